-- uses: star_facts, gold_dim_date
SELECT * FROM star_facts JOIN gold_dim_date ON date = pickup_ts::DATE
