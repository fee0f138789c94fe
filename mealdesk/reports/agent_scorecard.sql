SELECT
    dt,
    agent_id,
    count(*) AS chats,
    count(DISTINCT session_id) AS sessions,
    avg(aht) FILTER (aht >= 0) AS mean_aht,
    avg(agent_frt) FILTER (agent_frt >= 0) AS mean_agent_frt,
    sum(good_irs) FILTER (good_irs BETWEEN 0 AND total_irs)
        / nullif(sum(total_irs) FILTER (good_irs BETWEEN 0 AND total_irs), 0) AS timely_share,
    count(*) FILTER (reopen_flag = 1) AS reopened,
    avg(if(csat SIMILAR TO '[1-5]', csat, NULL)::INTEGER) AS mean_csat,
    (rank() OVER (PARTITION BY dt ORDER BY count(*) DESC))::INTEGER AS volume_rank
FROM $agent_chats
GROUP BY dt, agent_id
