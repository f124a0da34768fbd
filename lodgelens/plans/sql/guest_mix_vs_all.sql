-- Share and mean score of each nationality and travel group, per hotel and overall.
WITH overall AS (
    SELECT dimension, label, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS all_share,
        avg(points) AS all_avg_score
    FROM review_labels
    WHERE dimension IN ('nationality', 'group_name')
    GROUP BY dimension, label
)
SELECT hotel_id, dimension, label, count(*) AS reviews,
    count(*) / sum(count(*)) OVER (PARTITION BY hotel_id, dimension) AS hotel_share,
    avg(points) AS avg_score, all_share, all_avg_score
FROM review_labels JOIN overall USING (dimension, label)
GROUP BY hotel_id, dimension, label, all_share, all_avg_score
