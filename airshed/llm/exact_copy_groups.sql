-- uses: lowered_documents
select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
    row_number() over (partition by text order by doc_id desc nulls last) = 1 as kept,
    sha256(text) as text_sha256
from lowered_documents
window copies as (partition by text)
