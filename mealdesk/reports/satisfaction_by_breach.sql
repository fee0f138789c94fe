SELECT
    breach,
    breach_time,
    count(*) AS fact_rows,
    count(rating) AS rated,
    avg(rating) AS mean_csat,
    count(*) FILTER (rating >= 4) / nullif(rated, 0) AS satisfied_share,
    count(answer) AS surveyed,
    100 * (count(*) FILTER (answer >= 9) - count(*) FILTER (answer <= 6)) / nullif(surveyed, 0)
        AS net_promoter
FROM (
    SELECT
        breach,
        breach_time,
        if(csat SIMILAR TO '[1-5]', csat, NULL)::INTEGER AS rating,
        if(nps SIMILAR TO '[0-9]|10', nps, NULL)::INTEGER AS answer
    FROM $build_chat_facts
)
GROUP BY breach, breach_time
