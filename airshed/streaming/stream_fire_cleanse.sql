-- uses: fire_cleanse
select * from fire_cleanse
