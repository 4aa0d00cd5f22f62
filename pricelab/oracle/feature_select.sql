WITH {{specs}}
SELECT spec_id, feature, ordinal FROM selection
