"""Format templates for PII and non-PII values, used to generate labelled training examples for the tagger.

Regex matches alone cannot teach the tagger what the regexes miss or what to ignore, so these templates cover both.
Placeholders are filled randomly: ``#`` is a digit, ``B`` a number up to 255, ``H`` a hex digit and ``W`` a word.
A trailing ``C`` is the valid Luhn check digit, and a trailing ``X`` is an invalid one.
"""

from __future__ import annotations

import random
import re
import string

from dwellflow.llm.pii_patterns import (
    CARD_DIGITS,
    Span,
    find_rule_based_spans,
    passes_luhn,
)
from dwellflow.llm.span_crf import Example

PII_FORMATS = {
    "email": (
        "W@W.W",
        "W.W@W.W",
        "W_W@W.W.W",
        "W##@W.W",
        "W.##@W#.W.W",
        "W @ W.W",
        "W.W @ W.W",
        "W @ W . W",
    ),
    "ip": ("B.B.B.B", "B.B.B.B", "B.#.#.B", "B[.]B[.]B[.]B", "B.B.B[.]B"),
    "card": (
        *("C".rjust(num_digits, "#") for num_digits in CARD_DIGITS),
        *(
            "#### #### #### ###C",
            "####-####-####-###C",
            "####.####.####.###C",
            "#### ###### ####C",
        ),
        *("#### #### #### ###X", "####-####-####-###X", "#### ###### ####X"),
    ),
    "phone": (
        "+# (###) ###-####",
        "+# ### ### ####",
        "+#-###-###-####",
        "+## ## #### ####",
        "+## (#)## #######",
        "+## ###/#######",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
    ),
}
NON_PII_FORMATS = (
    *("#" * num_digits for num_digits in (*range(1, 14), 20, 24, 32)),
    *("X".rjust(num_digits, "#") for num_digits in CARD_DIGITS),
    *(
        "#.#",
        "##.##",
        "#.##############",
        "#.#.#",
        "v#.##.#",
        "##.#.####.###",
        "#.#.#.#.#",
        "#,###",
        "###,###,###",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-##-## ##:##:##",
        "####-####",
        "(####)",
    ),
    *(
        "$##.##",
        "##%",
        "+##",
        "-#.#",
        "+#.#%",
        "##-##",
        "###-###",
        "[##]",
        "978-#-###-#####-#",
        "##.####, -##.####",
    ),
    *(
        "# # # # # # # # # # # # # # # #",
        "## ## ## ## ## ## ## ##",
        "### ### ### ###",
        "####, ####, ####, ####",
    ),
    *(
        "W#",
        "W####",
        "W_######",
        "W-##",
        "#W",
        "@W",
        "W @ ##",
        "W @ W",
        "W@W",
        "H" * 8,
        "H" * 32,
        "H" * 40,
    ),
    "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
)
# Bare digits are labelled as a phone number or a mistyped card number only when they follow one of these keywords.
CONTEXT_KEYWORDS = {
    "phone": ("tel", "Tel.", "Tel:", "phone", "Phone:", "call", "mobile", "Fax:"),
    "card": ("card", "Card:", "Visa", "Mastercard"),
}
BARE_FORMATS = {
    "phone": ("##########", "###########", "### ### ####", "##### ######"),
    "card": ("###############X",),
}
_PREFIX_TEMPLATES = (
    "",
    "W ",
    "W W ",
    "W, ",
    "W. ",
    "W: ",
    "W\n",
    "W (",
    'W "',
    "W = ",
    "W!! ",
    "W | ",
)
_SUFFIX_TEMPLATES = (
    "",
    " W",
    " W W",
    ".",
    ". W",
    ", W",
    "\nW",
    ") W",
    '" W',
    "; W",
    "!! W",
    "? W",
    " | W",
    "* W",
)


def generate_synthetic_examples(num_examples: int, seed: int = 0) -> list[Example]:
    """Generate short labelled passages with one or two consecutive values each. About half of the values are PII."""
    rng = random.Random(seed)
    placeholder_generators = {
        "#": lambda: rng.choice(string.digits),
        "B": lambda: str(rng.randrange(256)),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
    }

    def render_random_template(templates: tuple[str, ...]) -> str:
        rendered = re.sub(
            "[#BHW]",
            lambda match: placeholder_generators[match[0]](),
            rng.choice(templates),
        )
        if not rendered.endswith(("C", "X")):
            return rendered
        digits = [int(char) for char in rendered if char.isdigit()]
        check_digits = [
            digit
            for digit in range(10)
            if passes_luhn([*digits, digit]) == rendered.endswith("C")
        ]
        return f"{rendered[:-1]}{rng.choice(check_digits)}"

    def generate_example() -> Example:
        text = render_random_template(_PREFIX_TEMPLATES)
        spans = []
        for separator in rng.choices([("",), ("", " "), ("", ", ")], [8, 2, 1])[0]:
            pii_type = rng.choice([*PII_FORMATS, *[None] * 5])
            text = text + separator
            templates = PII_FORMATS.get(pii_type, NON_PII_FORMATS)
            if pii_type in (*CONTEXT_KEYWORDS, None) and rng.random() < 0.2:
                text += f"{rng.choice(CONTEXT_KEYWORDS[pii_type])} " if pii_type else ""
                templates = BARE_FORMATS[pii_type or rng.choice([*CONTEXT_KEYWORDS])]
            start = len(text)
            text = text + render_random_template(templates)
            spans += [Span(pii_type, start, len(text))] if pii_type else []
        return text + render_random_template(_SUFFIX_TEMPLATES), spans

    return [generate_example() for _ in range(num_examples)]


def with_negative_example(text: str, span: Span) -> list[Example]:
    """Return the positive example, plus a negative one for a phone or card number with no preceding context keyword.

    The negative example has the same context around a non-PII number. Trained on positives alone, the tagger would
    learn to treat any common preceding word as a context keyword.
    """
    prefix = text[: span.start]
    suffix = text[span.end :]
    if span.kind not in CONTEXT_KEYWORDS or any(
        keyword.lower() in prefix.lower() for keyword in CONTEXT_KEYWORDS[span.kind]
    ):
        return [(text, [span])]
    *digits, last_digit = re.findall("[0-9]", text[span.start : span.end])
    negative_text = f"{prefix}{''.join(digits)}{(int(last_digit) + 1) % 10}{suffix}"
    return [(text, [span]), (negative_text, find_rule_based_spans(negative_text)[:1])]
