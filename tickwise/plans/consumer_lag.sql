-- Per consumer group and partition: position, pending records and their oldest and newest timestamps.
WITH latest AS (
  SELECT group_id, topic, partition, arg_max(committed_offset, (committed_at, committed_offset)) AS committed
  FROM offset_commits GROUP BY group_id, topic, partition
), parts AS (
  SELECT topic, partition, min("offset") AS earliest FROM topic_messages GROUP BY topic, partition
), grid AS (
  SELECT g.group_id, p.topic, p.partition, p.earliest, l.committed
  FROM (SELECT DISTINCT group_id FROM offset_commits) g
  CROSS JOIN parts p
  LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = p.topic AND l.partition = p.partition
), positions AS (
  SELECT group_id, topic, partition,
         CASE WHEN committed IS NULL OR committed < earliest THEN earliest ELSE committed END AS position,
         (committed IS NULL OR committed < earliest) AS reset
  FROM grid
)
SELECT p.group_id, p.topic, p.partition, p.position,
       count(m."offset") AS pending,
       min(m.timestamp) AS oldest_pending_timestamp,
       max(m.timestamp) AS newest_pending_timestamp
FROM positions p
LEFT JOIN topic_messages m ON m.topic = p.topic AND m.partition = p.partition AND m."offset" >= p.position
GROUP BY p.group_id, p.topic, p.partition, p.position
