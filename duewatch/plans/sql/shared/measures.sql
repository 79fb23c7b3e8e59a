-- Matches the whole name of each numeric source column.
'^(aon|last_rech_.*|.*[39]0)$'
