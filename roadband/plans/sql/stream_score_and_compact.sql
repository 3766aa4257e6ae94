-- uses: scored_messages
WITH placed AS (
    SELECT *, (row_number() OVER (ORDER BY seq) - 1) // ((count(*) OVER () + 2) // 3) + 1 AS third FROM scored_messages
), stored AS (
    SELECT compaction_no, predicted_risk, count(*) AS writes, max(seq) AS seq
    FROM placed JOIN (SELECT DISTINCT third AS compaction_no FROM placed) ON third <= compaction_no
    WHERE storable GROUP BY compaction_no, predicted_risk, accident_id
)
SELECT compaction_no::INT AS compaction_no, predicted_risk, sum(writes)::BIGINT AS writes, count(*) AS stored_rows,
       min(seq) AS oldest_seq, max(seq) AS newest_seq, count(*) AS rows_in_files
FROM stored GROUP BY 1, 2
