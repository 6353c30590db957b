-- needs: group_panel
SELECT ach_date, ind_code, sum(num) AS num, sum(den) AS den, sum(num) / nullif(sum(den), 0) AS rate
FROM group_panel WHERE submit_status GROUP BY ach_date, ind_code
