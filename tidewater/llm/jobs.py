"""Corpus jobs over a folder of tables: ``documents``, ``labels`` and ``pages``, one Parquet table each.

Every job is a function ``(spark, source_dir) -> DataFrame`` that applies one operator to its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.chat_windows import conversation_digests
from tidewater.llm.digest_merge import repeated_texts
from tidewater.llm.group_join import similar_documents
from tidewater.llm.html_text import extract_main_text
from tidewater.llm.infilling import fill_in_middle, frame_documents, with_digests
from tidewater.llm.labelled import crc_remainder
from tidewater.llm.line_dedup import drop_common_lines
from tidewater.llm.line_rules import judge_documents
from tidewater.llm.passage_dedup import remove_earlier_passages
from tidewater.llm.quality_ranking import score_quality
from tidewater.llm.sequence_packing import pack_documents
from tidewater.llm.source_mixing import mix_sources
from tidewater.llm.spelling_variants import count_words, group_variants, letter_runs, with_typing_errors
from tidewater.llm.storage import stored
from tidewater.llm.toxicity import score_toxicity

#: Weights of the sources in code point order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)

#: What ``repeated_text_report`` returns.
REPEATED_TEXTS_SQL = r"""
with texts as (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256 from documents
), groups as (
    select text_sha256, min(doc_id) as keep_id, count(*) as group_size from texts group by 1
)
select doc_id, keep_id, group_size, doc_id = keep_id as kept, text_sha256 from texts join groups using (text_sha256)
"""

#: What ``infilling_report`` returns.
INFILLING_SQL = """
with texts as (
    select doc_id, coalesce(text, '') as text, length(coalesce(text, '')) as n, sha256('1:' || doc_id) as h from documents
), chances as (
    select *, ('0x' || h[1:8])::bigint as h1, ('0x' || h[9:16])::bigint as h2, ('0x' || h[17:24])::bigint as h3, ('0x' || h[25:32])::bigint as h4
    from texts
), cuts as (
    select *, least(h1 % (n + 1), h2 % (n + 1)) as a, greatest(h1 % (n + 1), h2 % (n + 1)) as b,
        case when n = 0 or contains(text, '<P>') or contains(text, '<S>') or contains(text, '<M>') or h3 % 100 >= 90 then 'plain'
             when h4 % 100 < 20 then 'spm' else 'psm' end as form
    from chances
)
select doc_id, n, form, case when form <> 'plain' then a end as prefix_chars, case when form <> 'plain' then b - a end as middle_chars,
    sha256(case form when 'plain' then text
        when 'psm' then '<P>' || text[1:a] || '<S>' || text[b + 1:] || '<M>' || text[a + 1:b]
        else '<S>' || text[b + 1:] || '<P>' || text[1:a] || '<M>' || text[a + 1:b] end) as output_sha256,
    sha256(text) as restored_sha256
from cuts
"""

#: What ``common_lines_removed`` returns.
COMMON_LINES_SQL = r"""
with lines as (
    select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as i
    from documents
), keyed as (
    select *, translate(trim(line, E' \t\n\x0b\f\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key from lines
), common as (
    select key, max(doc_id) as holder from keyed where length(key) >= 40 group by key having count(distinct doc_id) >= 5
), judged as (
    select doc_id, i, line, holder is not null and doc_id <> holder as dropped from keyed left join common using (key)
)
select doc_id, count(*) as n_lines, count(*) filter (dropped) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by i) filter (not dropped), '')) as kept_sha256
from judged group by doc_id
"""


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def main_text_of_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page, and its length in characters."""
    found = extract_main_text(_table(spark, source_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a mix of all sources by weight takes from each document."""
    mixed, sources = mix_sources(_table(spark, source_dir, "documents"), F.array("source"), SOURCE_WEIGHTS)
    own = F.element_at("sources", 1)
    return mixed.join(sources, own.eqNullSafe(F.col("source"))).select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences, with a checksum of its ids."""
    packed = pack_documents(_table(spark, source_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one has."""
    stripped = remove_earlier_passages(_table(spark, source_dir, "documents"))
    return stripped.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labels."""
    held_out = crc_remainder("doc_id", 4) == 2
    scored = score_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labels."""
    held_out = crc_remainder("doc_id", 3) == 1
    scored = score_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def conversation_report(turns: DataFrame) -> DataFrame:
    """What the training windows of every conversation hold."""
    return conversation_digests(turns)


def document_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether the quality rules keep it."""
    return judge_documents(_table(spark, source_dir, "documents"))


def repeated_text_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which one of equal text stays."""
    return repeated_texts(_table(spark, source_dir, "documents"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_documents(_table(spark, source_dir, "documents"))


def infilling_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is arranged for fill-in-the-middle training, with digests of the new text and of the text rebuilt from it."""
    framed = stored(frame_documents(_table(spark, source_dir, "documents")), "frames")
    return with_digests(fill_in_middle(framed))


def common_lines_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without long lines that four or more others have, one of which keeps them."""
    left = drop_common_lines(_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of all documents with the commoner spelling that each belongs to; one word in 199 gets a typing error first."""
    runs = with_typing_errors(letter_runs(_table(spark, source_dir, "documents")), 199)
    return group_variants(count_words(runs))
