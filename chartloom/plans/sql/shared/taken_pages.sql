-- uses: page_visits
SELECT tries, page_no, held, a.* FROM page_visits JOIN page_attempts a ON a.seq = taken_seq
