WITH {{scored}},{{rates}}
SELECT symbol, accuracy, weighted_tpr, weighted_fpr FROM weighted
