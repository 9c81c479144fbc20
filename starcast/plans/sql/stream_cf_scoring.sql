-- uses: item_cf_job
SELECT * FROM item_cf_job
