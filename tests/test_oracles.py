"""Each query against DuckDB SQL that states its result directly.

The SQL applies the rules in their plainest form (for sentences, on each
file's whole content); the Spark plans compute the same rows in a
distributed way. Rows are compared as bags.
"""

import os

import pytest

from compare import diff, duck, duck_bag, spark_bag
from quire.plans import catalog, files, jobs, learn, markers, phrases, plays, scripts, sentences, spelling, steps, stream_audit, summary, words

CASES = {
    "word_counts": (words.word_counts, words.WORD_COUNTS_SQL),
    "most_common_words": (words.most_common_words, words.MOST_COMMON_WORDS_SQL),
    "vocabulary": (words.vocabulary, words.VOCABULARY_SQL),
    "longest_words": (words.longest_words, words.LONGEST_WORDS_SQL),
    "corpus_words": (words.corpus_words, words.CORPUS_WORDS_POSITIONS_SQL),
    "word_frequency_table": (words.word_frequency_table, words.WORD_FREQUENCY_TABLE_SQL),
    "hapax_words": (words.hapax_words, words.HAPAX_WORDS_SQL),
    "word_length_histogram": (words.word_length_histogram, words.WORD_LENGTH_HISTOGRAM_SQL),
    "corpus_sentences": (sentences.corpus_sentences, sentences.CORPUS_SENTENCES_ORACLE_SQL),
    "longest_sentences": (sentences.longest_sentences, sentences.LONGEST_SENTENCES_SQL),
    "sentence_length_histogram": (sentences.sentence_length_histogram, sentences.SENTENCE_LENGTH_HISTOGRAM_SQL),
    "repeated_sentences": (sentences.repeated_sentences, sentences.REPEATED_SENTENCES_SQL),
    "structure_counters": (markers.structure_counters, markers.STRUCTURE_COUNTERS_SQL),
    "marker_counts": (markers.marker_counts, markers.MARKER_COUNTS_SQL),
    "tag_inventory": (markers.tag_inventory, markers.TAG_INVENTORY_SQL),
    "marker_balance_check": (markers.marker_balance_check, markers.MARKER_BALANCE_CHECK_SQL),
    "tag_pairing_check": (markers.tag_pairing_check, markers.TAG_PAIRING_CHECK_SQL),
    "word_collocations": (phrases.word_collocations, phrases.WORD_COLLOCATIONS_SQL),
    "spelling_variants": (spelling.spelling_variants, spelling.SPELLING_VARIANTS_SQL),
    "split_scripts_by_character": (scripts.split_scripts_by_character, scripts.SPLIT_SCRIPTS_SQL),
    "publish_corpus_catalog": (catalog.publish_corpus_catalog, catalog.PUBLISH_CORPUS_CATALOG_SQL),
    "speaker_turns": (scripts.speaker_turns, scripts.SPEAKER_TURNS_SQL),
    "dialogue_exchanges": (scripts.dialogue_exchanges, scripts.DIALOGUE_EXCHANGES_SQL),
    "speech_word_counts": (markers.speech_word_counts, markers.SPEECH_WORD_COUNTS_SQL),
    "longest_speeches": (markers.longest_speeches, markers.LONGEST_SPEECHES_SQL),
    "word_counts_by_play": (plays.word_counts_by_play, plays.WORD_COUNTS_BY_PLAY_SQL),
    "top_words_per_play": (plays.top_words_per_play, plays.TOP_WORDS_PER_PLAY_SQL),
    "top_words_per_genre": (plays.top_words_per_genre, plays.TOP_WORDS_PER_GENRE_SQL),
    "longest_words_per_play": (plays.longest_words_per_play, plays.LONGEST_WORDS_PER_PLAY_SQL),
    "longest_words_per_genre": (plays.longest_words_per_genre, plays.LONGEST_WORDS_PER_GENRE_SQL),
    "longest_sentences_per_play": (plays.longest_sentences_per_play, plays.LONGEST_SENTENCES_PER_PLAY_SQL),
    "sentence_stats_per_play": (plays.sentence_stats_per_play, plays.SENTENCE_STATS_PER_PLAY_SQL),
    "structure_counters_per_play": (plays.structure_counters_per_play, plays.STRUCTURE_COUNTERS_PER_PLAY_SQL),
    "character_stats": (plays.character_stats, plays.CHARACTER_STATS_SQL),
    "top_speakers_per_play": (plays.top_speakers_per_play, plays.TOP_SPEAKERS_PER_PLAY_SQL),
    "top_words_per_character": (plays.top_words_per_character, plays.TOP_WORDS_PER_CHARACTER_SQL),
    "vocabulary_size_per_play": (plays.vocabulary_size_per_play, plays.VOCABULARY_SIZE_PER_PLAY_SQL),
    "words_unique_to_one_play": (plays.words_unique_to_one_play, plays.WORDS_UNIQUE_TO_ONE_PLAY_SQL),
    "distinctive_words_per_play": (plays.distinctive_words_per_play, plays.DISTINCTIVE_WORDS_PER_PLAY_SQL),
    "empty_word_lines": (plays.empty_word_lines, plays.EMPTY_WORD_LINES_SQL),
    "select_corpus_files": (files.select_corpus_files, files.SELECT_CORPUS_FILES_SQL),
    "scan_lines": (files.scan_lines, files.SCAN_LINES_SQL),
    "scan_records": (files.scan_records, files.SCAN_RECORDS_SQL),
    "validate_corpus_files": (files.validate_corpus_files, files.VALIDATE_CORPUS_FILES_SQL),
    "ingest_corpus_files": (files.ingest_corpus_files, files.INGEST_CORPUS_FILES_SQL),
    "line_file_consistency": (files.line_file_consistency, files.LINE_FILE_CONSISTENCY_SQL),
    "file_size_mismatch": (files.file_size_mismatch, files.FILE_SIZE_MISMATCH_SQL),
    "play_summary": (summary.play_summary, summary.PLAY_SUMMARY_SQL),
    "genre_summary": (summary.genre_summary, summary.GENRE_SUMMARY_SQL),
    "corpus_summary": (summary.corpus_summary, summary.CORPUS_SUMMARY_SQL),
    "stream_duplicate_audit": (stream_audit.stream_duplicate_audit, stream_audit.STREAM_DUPLICATE_AUDIT_SQL),
    "similar_plays": (learn.similar_plays, learn.SIMILAR_PLAYS_SQL),
    "strip_tags": (steps.strip_tags, steps.STRIP_TAGS_SQL),
    "normalize_text": (steps.normalize_text, steps.NORMALIZE_TEXT_SQL),
    "drop_empty": (steps.drop_empty, steps.DROP_EMPTY_SQL),
    "tokenize": (steps.tokenize, steps.TOKENIZE_SQL),
    "split_sections": (steps.split_sections, steps.SPLIT_SECTIONS_SQL),
    "normalize_whitespace": (steps.normalize_whitespace, steps.NORMALIZE_WHITESPACE_SQL),
    "top_by_count": (steps.top_by_count, steps.TOP_BY_COUNT_SQL),
    "top_by_length": (steps.top_by_length, steps.TOP_BY_LENGTH_SQL),
    "sink_delimited": (steps.sink_delimited, steps.SINK_DELIMITED_SQL),
    "sink_parquet": (steps.sink_parquet, steps.SINK_PARQUET_SQL),
    "catalog_table": (steps.catalog_table, steps.CATALOG_TABLE_SQL),
    "incremental_word_counts": (jobs.incremental_word_counts, jobs.INCREMENTAL_WORD_COUNTS_SQL),
}

# The folder with nulls, repeated rows and repeated keys gets every query;
# sf0.01 gets the four jobs and the cross-line operators.
LARGER = ["most_common_words", "longest_words", "longest_sentences", "structure_counters",
          "corpus_sentences", "speech_word_counts", "scan_records", "word_counts_by_play", "tag_pairing_check",
          "word_collocations", "speaker_turns", "spelling_variants",
          "split_scripts_by_character", "publish_corpus_catalog"]
PARAMS = [("odd", name) for name in CASES] + [("sf0.01", name) for name in LARGER]


@pytest.mark.parametrize("folder,name", PARAMS)
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    build, sql = CASES[name]
    df = build(spark, data_dir)
    got = spark_bag(df)
    want = duck_bag(duck(data_dir), sql, df.columns)
    assert got == want, diff(got, want)
