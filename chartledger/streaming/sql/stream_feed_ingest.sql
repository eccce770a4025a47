-- uses: accepted_feed_entries
SELECT * FROM accepted_feed_entries
