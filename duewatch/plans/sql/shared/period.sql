-- The period in which pdate lies.
CASE WHEN pdate <= '2016-07-13' THEN 'development' WHEN pdate <= '2016-07-23' THEN 'holdout' ELSE 'late' END
