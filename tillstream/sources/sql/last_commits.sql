-- Each group's last commit per partition.
SELECT * FROM consumer_commits
QUALIFY row_number() OVER (PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, commit_id DESC) = 1
