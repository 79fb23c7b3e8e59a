FROM ({{logged_scores}}) WHERE score IS NOT NULL AND outcome IS NOT NULL
