-- Players, rounds and paying players per date, app and market over the whole history.
SELECT round_start_dt, application_cd, market_cd,
       count(DISTINCT account_id) AS players, count(DISTINCT round_uuid) AS rounds,
       count(DISTINCT account_id) FILTER (WHERE payer_ind = 1) AS payers
FROM rounds GROUP BY 1, 2, 3
