SELECT loc_num, date_forecast, reported_month, concept_code,
       coalesce(own_anchor, sum(own_anchor * weight) OVER peers / sum(weight) OVER peers) AS anchor,
       own_anchor IS NULL AND anchor IS NOT NULL AS imputed
FROM weighted_anchors
WINDOW peers AS (PARTITION BY reported_month, concept_code)
