WITH borrowers AS (
    SELECT CustomerId, max(defaulted) AS outcome FROM loan_outcomes WHERE defaulted IS NOT NULL GROUP BY CustomerId
), judged AS (
    SELECT run_id, CAST(greatest(300, least(850, floor(850 - 550 * probability))) AS INT) AS cutoff, outcome
    FROM scored_holdout JOIN borrowers USING (CustomerId)
    WHERE probability IS NOT NULL AND CAST(probability AS VARCHAR) <> 'nan'
), cutoffs AS (
    SELECT DISTINCT run_id, cutoff FROM judged
)
SELECT c.run_id, c.cutoff,
       count(*) FILTER (j.cutoff >= c.cutoff) AS n_accepted,
       count(*) FILTER (j.cutoff >= c.cutoff) / count(*) AS accepted_share,
       avg(outcome) FILTER (j.cutoff >= c.cutoff) AS default_rate,
       count(*) FILTER (j.cutoff < c.cutoff AND outcome = 0) AS n_good_rejected
FROM cutoffs c JOIN judged j ON j.run_id = c.run_id
GROUP BY c.run_id, c.cutoff
