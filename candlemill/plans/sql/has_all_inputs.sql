-- An expression: whether a row has all ten model inputs.
return_lag1 + return_lag2 + return_lag3 + return_lag4 + return_lag5 + sma_7 + sma_21 + mom_7 + vol_14 + volume
    IS NOT NULL
