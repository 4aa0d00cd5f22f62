WITH {{matrix}}
SELECT SPY_open, SPY_open_sma_3, SPY_open_sma_5, SPY_open_sma_10, SPY_open_sma_15, SPY_open_sma_20, SPY_open_sma_3_rets_3, SPY_open_sma_3_rets_5, SPY_open_sma_3_rets_10, SPY_open_sma_3_rets_15, SPY_open_sma_3_rets_20, SPY_open_sma_5_rets_3, SPY_open_sma_5_rets_5, SPY_open_sma_5_rets_10, SPY_open_sma_5_rets_15, SPY_open_sma_5_rets_20, SPY_open_sma_10_rets_3, SPY_open_sma_10_rets_5, SPY_open_sma_10_rets_10, SPY_open_sma_10_rets_15, SPY_open_sma_10_rets_20, SPY_open_sma_15_rets_3, SPY_open_sma_15_rets_5, SPY_open_sma_15_rets_10, SPY_open_sma_15_rets_15, SPY_open_sma_15_rets_20, SPY_open_sma_20_rets_3, SPY_open_sma_20_rets_5, SPY_open_sma_20_rets_10, SPY_open_sma_20_rets_15, SPY_open_sma_20_rets_20 FROM matrix
