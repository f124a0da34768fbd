-- The first 1,000 guests.
SELECT row_number() OVER (ORDER BY guest_key)::INTEGER AS rank, guest_key
FROM guest_directory
QUALIFY rank <= 1000
