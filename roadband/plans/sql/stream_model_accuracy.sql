-- uses: scored_messages
SELECT received_at::DATE AS received_day, count(*) AS accidents, avg(-ln(greatest(p[severity], 1e-7))) AS loss,
       avg((list_position(p, list_max(p)) = severity)::INT) AS accuracy
FROM (SELECT * FROM scored_messages WHERE storable AND located AND severity BETWEEN 1 AND 4
      QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY seq) = 1)
GROUP BY 1
