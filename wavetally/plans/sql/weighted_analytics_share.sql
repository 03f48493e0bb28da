SELECT *, 1.96 * sqrt(weighted_share * (1 - weighted_share) / effective_responses) AS margin
FROM (
    SELECT year, sum(responses)::BIGINT AS responses, sum(analytics_titles) / sum(responses) AS share,
           sum(weight * analytics_titles) / sum(weight * responses) AS weighted_share,
           pow(sum(weight * responses), 2) / sum(weight * weight * responses) AS effective_responses
    FROM raked_cells
    GROUP BY year
)
