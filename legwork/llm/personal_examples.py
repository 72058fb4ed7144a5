"""Generate training examples for the PII tagger from an unlabelled corpus.

Corpus excerpts are weakly labelled with the regexes. Synthetic PII in additional formats is then
injected, along with hard negatives, so that the tagger learns formats and context rather than just
reproducing the regexes. Manually labelled examples can be appended to the result.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    regexp_instr,
    substring,
    when,
    xxhash64,
)

from legwork.llm.documents import sample_bottom_k, sanitized_text
from legwork.llm.personal_data import pattern_spans
from legwork.llm.spans import Span
from legwork.llm.tagger import Example

SAMPLE_SIZE = 6000

_EXCERPT_LENGTH = 90

# Template placeholders: "#" is a digit, "N" a number up to 255, "X" a hex digit, "W" a word,
# "T" a top-level domain and "P" a punctuation mark.
_PII_TEMPLATES = {
    "email": [
        "W@W.T",
        "W.W@W.T",
        "W_W##@W.W.T",
        "W.##@W#.W.T",
        "W[at]W[dot]T",
        "W.W(at)W.T",
    ],
    "ip": ["N.N.N.N", "N.N.#.N", "##.#.#.N", "N[.]N[.]N[.]N"],
    "card": [
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "#-###-###-####",
    ],
}
_HARD_NEGATIVE_TEMPLATES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#######",
        "####-####",
        "##-##",
        "(####)",
        "[##]",
    ),
    *(
        "#.#",
        "#.#.",
        "#.##.#",
        "v#.#.#",
        "$###.##",
        "#,###,###",
        "##%",
        "+##",
        "#.#####",
    ),
    *("####-##-##", "##/##/####", "##.##.####", "##:##", "####-##-## ##:##:##"),
    *(
        "@W",
        "W.T",
        "www.W.T",
        "https://W.T/W",
        "W_W",
        "W-W",
        "W##",
        "(W)",
        "[W]",
        "W(W)",
    ),
    *("X" * 12, "X" * 32, '"' + "X" * 40 + '"', "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX"),
    *(
        "W's",
        "W;",
        "W?",
        "W: W",
        "<W>",
        "{W}",
        "W = W",
        "W + W",
        "W/W",
        "~W^",
        "`W\\",
        "“W” —",
    ),
    *(
        "WP",
        "PW",
        "WPW",
        "WPWP",
        "PWPWP",
        "WPWPWPP",
        "W.W(W)",
        "W_W.W",
        "__W__",
        "W[W]",
        "P #",
    ),
]
_TOP_LEVEL_DOMAINS = ["com", "org", "net", "de", "fr", "es", "co.uk"]
_PUNCTUATION_PAIRS = (
    [("", "")] * 8 + [("", suffix) for suffix in ".,.,;!"] + ["()", "<>", '""']
)
_FALLBACK_WORDS = ["mail", "example", "office", "contact"]


def sample_examples(
    documents: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> list[Example]:
    """Build ``sample_size`` labelled examples from at most that many 90-character excerpts.

    Each excerpt is taken around the document's first digit or at sign, if any. The sample depends
    only on the texts and ``seed``. A corpus with no text produces no examples.
    """
    text = col("text")
    sample_hash = xxhash64(lit(seed), text)
    anchor_pos = regexp_instr(text, lit("[0-9@]"))
    random_start = (
        pmod(sample_hash, greatest(length(text) - _EXCERPT_LENGTH, lit(1))) + 1
    )
    start = (
        when(anchor_pos > 0, greatest(anchor_pos - 30, lit(1)))
        .otherwise(random_start)
        .cast("int")
    )
    excerpts = (
        documents.select(sanitized_text().alias("text"))
        .filter(text != "")
        .select(
            sample_hash.alias("draw"),
            substring(text, start, _EXCERPT_LENGTH).alias("excerpt"),
        )
    )
    sample = sample_bottom_k(excerpts, sample_size, documents.count()).collect()
    # With few distinct texts, every hash may exceed the sampling threshold. Fall back to all rows.
    sample = sample or sample_bottom_k(excerpts, sample_size, sample_size).collect()
    return label_excerpts([row.excerpt for row in sample], sample_size, seed)


def label_excerpts(
    excerpts: list[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Build ``num_examples`` labelled examples by cycling through the excerpts."""
    rng = Random(seed)
    vocabulary = re.findall(r"\b[A-Za-z]{2,12}\b", " ".join(excerpts)) + _FALLBACK_WORDS
    examples = []
    for i in range(num_examples if excerpts else 0):
        excerpt = excerpts[i % len(excerpts)]
        if re.search("[0-9@]", excerpt) and i < len(excerpts):
            examples.append((excerpt, pattern_spans(excerpt, check_cards=False)))
        else:
            context_words = [
                word for word in excerpt.split() if not re.search("[0-9@]", word)
            ]
            examples.append(
                _inject_synthetic_values(
                    context_words or _FALLBACK_WORDS, vocabulary, rng
                )
            )
    return examples


def _inject_synthetic_values(
    context_words: list[str], vocabulary: list[str], rng: Random
) -> Example:
    text, spans = "", []
    for word in context_words:
        text += word + " " * rng.choices((1, 2, 24), (96, 3, 1))[0]
        random_value = rng.random()
        if random_value < 0.12:
            kind = rng.choice(list(_PII_TEMPLATES))
            value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), vocabulary, rng)
            prefix, suffix = rng.choice(_PUNCTUATION_PAIRS)
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += f"{prefix}{value}{suffix} "
        elif random_value < 0.4:
            text += (
                _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), vocabulary, rng)
                + " "
            )
    return text + rng.choice(vocabulary), spans


def _fill_template(template: str, vocabulary: list[str], rng: Random) -> str:
    choices = {
        "#": "0123456789",
        "N": range(256),
        "X": "0123456789abcdef",
        "W": vocabulary,
        "T": _TOP_LEVEL_DOMAINS,
        "P": string.punctuation.replace("@", "") + "()[]._" * 3,
    }
    return "".join(str(rng.choice(choices.get(symbol, symbol))) for symbol in template)
