-- The stream gives what the batch join gives.
-- uses: lookup_join
SELECT * FROM lookup_join
