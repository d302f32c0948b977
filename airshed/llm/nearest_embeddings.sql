with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
    from embeddings
    where vec_id is not null
        and len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores as (
    select asked.vec_id as query_id, offered.vec_id,
        list_inner_product(asked.vector, offered.vector)::bigint as score
    from vectors asked join vectors offered on asked.vec_id != offered.vec_id
    where asked.vec_id % 50 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank,
    vec_id, score
from scores
qualify rank <= 5
