-- Groups of listings connected by mutual neighbourhood.
WITH RECURSIVE mutual AS (
    SELECT a.listing_no, b.listing_no AS partner
    FROM similar_hotels a
    JOIN similar_hotels b
        ON a.similar_listing_no = b.listing_no AND b.similar_listing_no = a.listing_no
    WHERE round(a.similarity, 6) > 0
), reached AS (
    SELECT listing_no, listing_no AS origin FROM catalogue_lenient
    UNION
    SELECT partner, origin FROM reached JOIN mutual USING (listing_no) WHERE origin < partner
)
SELECT listing_no, group_no, count(*) OVER (PARTITION BY group_no) AS group_size,
    count(partner)::INTEGER AS links
FROM (SELECT listing_no, min(origin) AS group_no FROM reached GROUP BY listing_no)
LEFT JOIN mutual USING (listing_no)
GROUP BY listing_no, group_no
