-- Every arrears row with money rounded to whole pounds as the store keeps it.
SELECT 'MONEY_SCALE_RISK' AS issue, person_id,
       CAST(debt AS DECIMAL(18, 0)) AS debt, CAST(credit AS DECIMAL(18, 0)) AS credit,
       CAST(pending AS DECIMAL(18, 0)) AS pending
FROM arrears
