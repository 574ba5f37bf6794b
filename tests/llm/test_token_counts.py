from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from partpulse.llm.corpus import read_table
from partpulse.llm.piece_model import load_model, text_piece_ids
from partpulse.llm.queries import word_piece_counts
from partpulse.llm.token_counts import PieceAutomaton, count_tokens
from tests.llm.support import collect_sorted, create_docs_with_ids

PIECE = st.text("abc", min_size=1, max_size=5)


def greedy_count(word: str, vocabulary: set[str]) -> int:
    count = 0
    while word:
        prefix = "##" if count else ""
        length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in vocabulary), 0
        )
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


@settings(max_examples=300, deadline=None)
@given(
    st.sets(PIECE | PIECE.map("##{}".format), max_size=30),
    st.lists(st.text("abc", min_size=1), max_size=20),
)
def test_automaton_counts_match_greedy_tokenization(vocabulary, words):
    automaton = PieceAutomaton.from_word_pieces(vocabulary)
    assert [automaton.count(word) for word in words] == [
        greedy_count(word, vocabulary) for word in words
    ]


def test_token_counts_match_hand_computed_values(spark):
    automaton = PieceAutomaton.from_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz", ",", "好"]
    )
    texts = ["abcdz", " abcdx,a  abcq ", "好好你", None, "", " \n", "a" + "b" * 100_000]
    rows = collect_sorted(count_tokens(create_docs_with_ids(spark, texts), automaton))
    assert [(row.n_words, row.n_tokens, row.n_unknown) for row in rows] == [
        (1, 4, 0),
        (4, 4, 1),
        (3, 3, 1),
        *[(0, 0, 0)] * 3,
        (1, 100_001, 0),
    ]


def test_sample_counts_match_wordpiece_tokenizer(spark, sample):
    tokens = [
        piece[1:] if piece.startswith(" ") else f"##{piece}"
        for piece in text_piece_ids(load_model())
    ]
    vocabulary = {token: token_id for token_id, token in enumerate(["[UNK]", *tokens])}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    # Exclude digits: they can only start a word after a standalone space token, which WordPiece cannot represent.
    docs = read_table(spark, sample, "documents").filter(
        "text rlike '^[A-Za-z ,.!|\\n]*$'"
    )
    rows = word_piece_counts(spark, sample).join(docs, "doc_id").collect()
    assert len(rows) > 100
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(row.text)) for row in rows
    ]
