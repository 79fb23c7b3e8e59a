-- The four folds that cut the labelled loans at the middle and the turn of each month.
FROM (VALUES
    ('june_early', DATE '2016-06-01', DATE '2016-06-13'),
    ('june_late', DATE '2016-06-14', DATE '2016-06-30'),
    ('july_early', DATE '2016-07-01', DATE '2016-07-13'),
    ('july_late', DATE '2016-07-14', DATE '2016-07-23')
) AS folds (fold, first_day, last_day)
