-- uses: merge_feeds
SELECT * FROM merge_feeds
