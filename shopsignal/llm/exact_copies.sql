with normalised as (
    select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as text from documents
)
select
    doc_id,
    min(doc_id) over same_text as keep_id,
    count(*) over same_text as group_size,
    doc_id = min(doc_id) over same_text as kept,
    sha256(text) as text_sha256
from normalised
window same_text as (partition by text)
