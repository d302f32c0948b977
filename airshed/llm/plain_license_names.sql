-- uses: lowered_documents
with texts as (
    select doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from lowered_documents
),
words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) - 1 as place from texts
),
places as (
    select doc_id, place,
        case
            when word in ('mit', 'apache') and lead(word) over text = 'license' then word
            when word = 'general' and lead(word) over text = 'public'
                and lead(word, 2) over text = 'license' then 'gpl'
        end as label
    from words
    window text as (partition by doc_id order by place)
    qualify label is not null
)
select doc_id, len(words) as n_words, count(label) as n_base,
    min(place) as first_word, max(place) as last_word,
    coalesce(string_agg(distinct label, ',' order by label), '') as base_labels
from texts left join places using (doc_id)
group by all
