-- needs: clean_measures
SELECT * FROM clean_measures
