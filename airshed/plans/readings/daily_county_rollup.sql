-- uses: county_rollups
select * exclude (cadence, early_rows) from county_rollups where cadence = 'daily'
