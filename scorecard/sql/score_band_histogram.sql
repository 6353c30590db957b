-- needs: payouts
SELECT ach_date, ind_code, band, count(*) AS cells FROM payouts GROUP BY ach_date, ind_code, band
