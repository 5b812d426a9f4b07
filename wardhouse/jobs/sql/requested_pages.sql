-- Every request of a run.
SELECT * FROM followed_links WHERE page_no <= 50
