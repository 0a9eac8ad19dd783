"""Ids beyond 2**53 beside nulls and repeated ones come back with all their digits."""

import pytest

from starforge.llm.fingerprints import fingerprint_with_edits
from starforge.llm.idfiles import read_ids, write_ids
from starforge.llm.lines import remove_repeated_lines
from starforge.llm.mixing import mix_sources
from starforge.llm.neardup import near_duplicates
from starforge.llm.packing import pack
from starforge.llm.quality import judge_quality
from starforge.llm.selection import resample
from starforge.llm.shards import assign_shards
from starforge.llm.tokens import BYTE_LEVEL, LOWER_WORDS, tokenizer_file
from starforge.session import work_dir

IDS = [1152921504606846977, 1152921504606846979, None, 5, 5, None, -(1 << 63)]
TEXTS = ["one text of some words", "another text with other words", "a third one", "", None, "a third one", "last words of all"]


def files(docs):
    folder = work_dir(docs.sparkSession, "odd-ids")
    write_ids(docs, folder, tokenizer_file(BYTE_LEVEL))
    return read_ids(docs.sparkSession, folder)


def labels(docs):
    return docs.sparkSession.createDataFrame([], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("operator", [
    lambda docs: judge_quality(docs, labels(docs)), lambda docs: assign_shards(docs, ["doc_id", "text"], 3), files, near_duplicates,
    lambda docs: resample(docs, labels(docs), share=1.0), fingerprint_with_edits, lambda docs: pack(docs, tokenizer_file(LOWER_WORDS)),
    remove_repeated_lines, mix_sources])
def test_ids_stay_exact(spark, operator):
    docs = spark.createDataFrame([(i, t, "s") for i, t in zip(IDS, TEXTS)], "doc_id long, text string, source string").coalesce(1)
    found = [r["doc_id"] for r in operator(docs).collect()]
    assert sorted(found, key=str) == sorted(IDS, key=str)


def test_one_row_of_each_text_without_an_id_counts_as_kept(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "x y z"), (3, "A b c d e f"), (None, "")], "doc_id long, text string")
    assert sorted(map(str, ((r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()))) == sorted(
        map(str, [(2, 3, False), (1, None, True), (2, 3, True), (0, None, True)]))
