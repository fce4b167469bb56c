"""Synthetic labeled sentences for training the PII model when no annotated documents are available.

All names and numbers are randomly generated, not taken from real people.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from chaincrew.llm.pii_spans import PII_KEYWORDS, NON_PII_KEYWORDS, Span, passes_luhn

# Template placeholders: # is a digit, N a digit from 2 to 9, C the first digit of a card, H a hex
# digit, O an octet, Y a year, M a month, D a day, W a word and T a top-level domain.
# These formats are PII in any context, unless preceded by a non-PII keyword.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "W@W.T",
        "W.W##@W.W.T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
        "W at W dot T",
        "W @ W.T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "2HHH:HHH:HHHH:H:HH:HHHH:HHH:HHHH",
        "2HHH:HHH::HHHH:HH",
    ),
    "card": (
        "C###############",
        "C### #### #### ####",
        "C###-####-####-####",
        "C###.####.####.####",
        "37## ###### #####",
    ),
    "phone": (
        "+1 (###) N##-####",
        "+1-N##-N##-####",
        "+N# ## #### ####",
        "+N# ### #######",
        "+N# # ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-8##-N##-####",
        "0N# #### ####",
        "0N ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
}
# These formats are PII only when preceded by a keyword of the same kind.
AMBIGUOUS_FORMATS = {
    "phone": ("N##N######", "N## N## ####", "N##-####", "0N## ######", "N## ### ###"),
    "ssn": ("#########", "### ## ####"),
}
NON_PII_FORMATS = (
    *(
        "Y-M-D",
        "D.M.Y",
        "M/D/Y",
        "Y-M-D M:D:D",
        "Y-Y",
        "Y Y Y",
        "(Y) ###-###",
        "YMD",
        "YMD####",
    ),
    *(
        "N ### ###",
        "N#.###.###",
        "N.###.###.###",
        "N#####.##",
        "#.#########",
        "##.##### ##.#####",
    ),
    *("#.#.####.##", "#.##.#.#.##", "978-#-###-#####-#", "978##########", "1#########"),
    *(
        "# ## # ### ## # ##",
        "## ## ## ## ## ## ## ##",
        "O O O O O O O",
        "#### #### #### #### ####",
    ),
    *(
        "H" * 40,
        "H" * 18,
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "W-#######",
        "W##########",
    ),
    *("W at W.W", "W at W.T", "M:D:D", "N#", "M/D", "#####-####"),
)
N_EXAMPLES = 5000


def generate_examples(
    count: int = N_EXAMPLES, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts containing up to three possibly adjacent values, along with their PII spans."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = _generate_filler(rng), []
        for _ in range(rng.randint(1, 3)):
            kind, keyword, value = _sample_value(rng)
            prefix, suffix = rng.choices(
                ["  ", " .", " ,", "()", '""'], [12, 2, 2, 1, 1]
            )[0]
            text += (
                keyword and keyword + rng.choice([" ", ": ", " is ", " me on "])
            ) + prefix.strip()
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += f"{value}{suffix.strip()} {_generate_filler(rng)}"
        yield text.rstrip(), spans


def _sample_value(rng: Random) -> tuple[str | None, str, str]:
    """Sample a value and return its kind (None if not PII), leading keyword (or "") and text."""
    non_pii_keyword = rng.choice(NON_PII_KEYWORDS)
    random_draw = rng.random()
    if random_draw < 0.3:
        value = _fill_template(rng.choice(NON_PII_FORMATS), rng)
        return None, rng.choice(["", non_pii_keyword]), value
    formats = AMBIGUOUS_FORMATS if random_draw < 0.45 else UNAMBIGUOUS_FORMATS
    kind, template = rng.choice(
        [(kind, template) for kind in formats for template in formats[kind]]
    )
    value = _fill_template(template, rng)
    pii_keyword = rng.choice(PII_KEYWORDS[kind])
    if formats is AMBIGUOUS_FORMATS:
        keyword = rng.choice([pii_keyword, pii_keyword, "", non_pii_keyword])
        return kind if keyword == pii_keyword else None, keyword, value
    if kind == "card":
        valid_card = _with_check_digit(value)
        if value != valid_card and rng.random() < 0.2:
            return None, rng.choice(["", non_pii_keyword]), value
        value = valid_card
    elif kind in AMBIGUOUS_FORMATS and value[0].isdigit() and rng.random() < 0.15:
        return None, non_pii_keyword, value
    return kind, rng.choice(["", "", pii_keyword]), value


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "C": lambda: rng.randrange(2, 7),
        "H": lambda: f"{rng.randrange(16):x}",
        "O": lambda: rng.randrange(256),
        "Y": lambda: rng.randrange(1900, 2040),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 28):02}",
        "W": lambda: _generate_word(rng),
        "T": lambda: rng.choice(["com", "org", "net", "de", "fr", "example"]),
    }
    return "".join(
        str(generators[char]()) if char in generators else char for char in template
    )


def _with_check_digit(card: str) -> str:
    payload = "".join(filter(str.isdigit, card[:-1]))
    return card[:-1] + next(
        digit for digit in string.digits if passes_luhn(payload + digit)
    )


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))


def _generate_filler(rng: Random) -> str:
    separators = rng.choices(
        [" ", ", ", ".\n"], [8, 1, 1], k=rng.choice([0, 0, 1, 3, 5])
    )
    return "".join(_generate_word(rng) + separator for separator in separators)
