"""Synthetic labelled texts for bootstrapping a model when no annotated corpus is available.

All names, numbers and addresses are randomly generated. The model learns the context phrases and
formats of personal data from them, not any real identities.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from quotemill.llm.pii.patterns import Span, is_card_number

# Context phrases that introduce each kind of PII, in English, German, French and Spanish.
CONTEXT_TEMPLATES = {
    "name": (
        "Mr {}|Mr. {}|Mrs {}|Mrs. {}|Ms {}|Ms. {}|Dr {}|Dr. {}|Prof. {}|my name is {}|Name: {}"
        "|signed by {}|written by {}|Regards, {}|Sincerely, {}|Herr {}|Herrn {}|Frau {}"
        "|ich heiße {}|Monsieur {}|Madame {}|Mme {}|je m'appelle {}|Señor {}|Señora {}|me llamo {}"
    ),
    "phone": (
        "call {}|call me at {}|call me on {}|phone {}|Phone: {}|phone number is {}|Tel. {}|Tel: {}"
        "|mobile {}|Fax: {}|Telefon {}|Telefon: {}|téléphone {}|Tél. {}|teléfono {}|móvil {}"
    ),
    "card": (
        "card {}|Card: {}|card number {}|Visa {}|Mastercard {}|Kreditkarte {}"
        "|carte bancaire {}|tarjeta {}"
    ),
}
# Negative examples: contexts for capitalised words and numbers that are not PII.
NEGATIVE_TEMPLATES = (
    "in {}|from {}|by {}|is {}|the city of {}|at {}|on {}|order {}|order number {}|invoice {}"
    '|version {}|page {}|serial number is {}|ISBN {}|token = "{}"|Title: {}|({})'
)
# Format placeholders: 9 is a digit, N a run of digits, f a hex digit, x a lowercase word,
# X a capitalised word and U an uppercase word.
VALUE_FORMATS = {
    "name": "X|X|X X|X X|X X-X|X X X",
    "phone": (
        "999-9999|999-999-9999|999.999.9999|999 999 9999|9999999999|0999 9999999|99 99 99 99 99"
    ),
    "card": "9999 9999 9999 9999|9999-9999-9999-9999|9999999999999999|9999 999999 99999",
}
# Formats that are recognisable without context. Card numbers get a valid check digit appended.
UNAMBIGUOUS_FORMATS = {
    "email": "x@x.x|x.x@x.x|x99@x-x.x|X.X@x.x|x.99@x9.x.x",
    "phone": "+9 (999) 999-9999|+99 999 9999999|+99999999999|+9-999-999-9999",
    "card": "999999999999999|99999999999999|9999-9999-9999-999",
}
NEGATIVE_FORMATS = (
    "X|X X|X X X|U|U U|U X|UNU|N|N|N|N N|9|9999|9.9|9.9.99|9999-99-99|N.N.N.N|"
    + "f" * 24
)
_PLACEHOLDERS = {
    "9": (string.digits, 1, 1),
    "N": (string.digits, 1, 20),
    "f": ("0123456789abcdef", 1, 1),
    "x": (string.ascii_lowercase, 6, 9),
    "X": (string.ascii_lowercase, 6, 9),
    "U": (string.ascii_uppercase, 6, 9),
}


def generate_synthetic_examples(
    num_examples: int = 1_200, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts and their spans. Each has a few values in context, plus context-free repeats."""
    rng = random.Random(seed)
    for _ in range(num_examples):
        mentions = [
            _generate_unambiguous_mention(rng),
            *(mention for _ in range(3) for mention in _generate_mentions(rng)),
        ]
        rng.shuffle(mentions)
        text, spans = "", []
        for kind, template, value in mentions:
            prefix, suffix = template.split("{}")
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix + _generate_filler_text(rng)
        yield text, spans


def _generate_unambiguous_mention(rng: random.Random) -> tuple[str, str, str]:
    kind = rng.choice([*UNAMBIGUOUS_FORMATS])
    value = _fill_format(rng.choice(UNAMBIGUOUS_FORMATS[kind].split("|")), rng)
    if kind == "card":
        value = next(filter(is_card_number, (value + digit for digit in string.digits)))
    return kind, "{}", value


def _generate_mentions(rng: random.Random) -> Iterator[tuple[str | None, str, str]]:
    kind = rng.choice(["name", "name", *CONTEXT_TEMPLATES])
    value = _fill_format(rng.choice(VALUE_FORMATS[kind].split("|")), rng)
    template = rng.choice(CONTEXT_TEMPLATES[kind].split("|"))
    if rng.random() < 0.5:
        kind = None
        template = rng.choice(["{}", rng.choice(NEGATIVE_TEMPLATES.split("|"))])
        value = rng.choice(
            [value, _fill_format(rng.choice(NEGATIVE_FORMATS.split("|")), rng)]
        )
    yield kind, rng.choice([template, template[0].upper() + template[1:]]), value
    shortened = value.split()[-1] if value[0].isalpha() else value.replace("-", "")
    for _ in range(rng.choice([0, 0, 1, 2])):
        yield kind, "{}", rng.choice([value, shortened, shortened.upper()])


def _generate_filler_text(rng: random.Random) -> str:
    words = _fill_format("x x", rng)
    variants = (
        f" {words}",
        f", {words}",
        f". {words.capitalize()}",
        f"! {words.upper()}",
    )
    return rng.choice(variants) + rng.choice([" ", " ", ", ", ". ", ".\n"])


def _fill_format(value_format: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match[str]) -> str:
        alphabet, min_length, max_length = _PLACEHOLDERS[match[0]]
        value = "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
        return value.capitalize() if match[0] == "X" else value

    return re.sub("|".join(_PLACEHOLDERS), fill_placeholder, value_format)
