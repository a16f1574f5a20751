-- uses: reviewer_rings
SELECT user_id, ring_id, ring_size FROM reviewer_rings
