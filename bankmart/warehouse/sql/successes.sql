-- The postings that went through.
-- uses: postings
SELECT * FROM postings WHERE status = 'SUCCESS'
