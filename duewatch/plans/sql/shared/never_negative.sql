-- Matches the names of durations, counts and amounts.
'^(aon|last_rech_|cnt_|sumamnt_ma_rech|medianamnt_ma_rech|amnt_loans)'
