from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from feedweir.llm.bpe import tokenizer_file
from feedweir.llm.corpus import read_table
from feedweir.llm.queries import VOCABULARY_FILE, word_piece_counts
from feedweir.llm.token_counts import WordPieceCounter, count_tokens, read_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def greedy_count(word: bytes, pieces: set[bytes]) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (n for n in range(len(remaining), 0, -1) if remaining[:n] in pieces), 0
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.from_regex(rb" ?[abc]{1,4}", fullmatch=True), max_size=25),
    st.text("abc", min_size=1),
)
def test_automaton_count_equals_greedy_count(pieces, word):
    assert WordPieceCounter(pieces).count(word.encode()) == greedy_count(
        word.encode(), pieces
    )


def test_word_piece_counts_match_tokenizers_library(tmp_path):
    vocabulary = ["[UNK]", "a", "abcdx", "é", "##b", "##c", "##cdy", "##dz", "##è"]
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary), encoding="utf-8")
    counter = WordPieceCounter(read_pieces(str(tmp_path / "vocab.txt")))
    model = WordPiece(
        {piece: n for n, piece in enumerate(vocabulary)}, unk_token="[UNK]"
    )
    for word in ["abcdz", "abcdx", "abcdy", "abcd", "b", "éè", "éé", "abcdxb"]:
        assert max(counter.count(word.encode()), 1) == len(model.tokenize(word))


def test_preserves_edge_case_long_and_duplicate_rows(spark):
    counter = WordPieceCounter([b" a", b" b", b"a", b" on", b"e"])
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a" * 300_000, "b " * 1_500_000]),
        (3, "one"),
        (None, "ab"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, rows), "n_tokens"), counter
    )
    assert [
        (r.n_words, r.n_tokens, r.n_unknown) for r in counts_df.drop("text").collect()
    ] == [
        *[(0, 0, 0)] * 3,
        *[
            (1, 2, 0),
            (4, 4, 4),
            (80, 80, 0),
            (1, 300_000, 0),
            (1_500_000, 1_500_000, 0),
        ],
        *[(1, 2, 0), (1, 1, 1)],
    ]
    assert count_tokens(make_numbered_documents(spark, []), counter).collect() == []


def test_token_counts_equal_greedy_counts_on_sample_data(spark, corpus_dir):
    pieces = set(read_pieces(tokenizer_file(VOCABULARY_FILE)))
    texts = collect_sorted_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, sum(greedy_count(w, pieces) for w in text.encode().split()))
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(word_piece_counts(spark, corpus_dir), "doc_id", "n_tokens")
        == expected
    )
