-- needs: clean_measures
SELECT * FROM clean_measures WHERE ach_date = 20230930
