"""Synthetic labelled sentences for bootstrapping a span model on unannotated corpora.

Every value is generated randomly from a format, so none is real personal data. In a format, ``#``
stands for a digit, ``?`` for a lowercase letter, ``^`` for an uppercase letter, ``~`` for a hex
digit and ``*`` for any letter or digit. A trailing ``%`` is the Luhn check digit of a card number.
"""

import string
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwatch.runtime import create_local_dataframe

_WILDCARDS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_FILLER_WORDS = (
    "the of and a to it was we see then here und der mit le et dans que el con".split()
)


class ExampleTemplate(NamedTuple):
    """Value formats for a PII kind (``None`` for non-PII), and sentences with a ``{}`` placeholder."""

    kind: str | None
    formats: str
    sentences: str


# Alternatives are separated by a vertical bar.
_EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        "??? [at] ????? [dot] ???|???.????(at)????.??|???? @ ?????.???",
        "{}|mail {}",
    ),
    ExampleTemplate(
        None, "# @ ##.##|## @ #.##|????? @ ##.##", "{}|total {}|bought {} EUR"
    ),
    ExampleTemplate(
        "ip",
        "1##[.]##[.]#[.]1##|##.1##.##.#|2001:db8::~~~~:~~|fe80::~~:~~:~~",
        "{}|host {}",
    ),
    ExampleTemplate("ip", ":".join(["~~~~"] * 8), "{}|login from {}"),
    ExampleTemplate(
        None, "1#:3#:4#|#:2#:0#|#.#.7##.#|##.4##.9##.###|#:#:#", "{}|at {}|version {}"
    ),
    ExampleTemplate(
        "card", "4##############%|52#############%|37############%", "{}|{} 12|card {}"
    ),
    ExampleTemplate(
        "card",
        "4### #### #### ###%|51##-####-####-###%|4###.####.####.###%",
        "{}|Karte {}",
    ),
    ExampleTemplate(None, "################|4###############|5###############", "{}"),
    ExampleTemplate(
        "card",
        "#### #### #### ####|34## ###### #####|################",
        "card {}|visa: {}",
    ),
    ExampleTemplate(
        None,
        "978##########|1############|9#################|19## 19## 20## 20##",
        "{}|{} ms",
    ),
    ExampleTemplate(
        None,
        "################|####-####-####|##########|#########",
        "order {}|tracking {}",
    ),
    ExampleTemplate(
        "phone",
        "(###) ###-####|###-###-####|###.###.####|+1 (###) ###-####",
        "{}|call {}",
    ),
    ExampleTemplate(
        "phone",
        "0## #### ####|0# ## ## ## ##|0###/#######|+## ### ### ###",
        "{}|Tel. {}",
    ),
    ExampleTemplate("phone", "+1 (###) ###-####|(###) ###-####", "{} 1024|2020 {}"),
    ExampleTemplate(
        "phone",
        "##########|### ### ####|### ### ###",
        "phone: {}|call me on {}|móvil {}",
    ),
    ExampleTemplate(
        None,
        "1#########|2## ### ###|1#.###.###|3#######|7########",
        "{}|{} people|total {}",
    ),
    ExampleTemplate(
        None, "###-###-####|###-##-####|0.############", "part {}|SKU {}|invoice {}"
    ),
    ExampleTemplate("national_id", "###-##-####", "{}|SSN {}"),
    ExampleTemplate(
        "national_id", "#########|### ## ####", "SSN: {}|social security number {}"
    ),
    ExampleTemplate(
        "bank_account",
        "DE## #### #### #### #### ##|GB##^^^^##############",
        "{}|IBAN {}",
    ),
    ExampleTemplate(
        "bank_account",
        "NL## ^^^^ #### #### ##|ES######################",
        "{}|account {}",
    ),
    ExampleTemplate(None, "^^##^^^^####|^^############", "{}|serial {}|model {}"),
    ExampleTemplate(
        "birth_date", "19##-0#-1#|1#.0#.19##|#/2#/19##", "born {}|DOB: {}|geboren am {}"
    ),
    ExampleTemplate(
        None,
        "20##-0#-1#|1#.0#.19##|#/2#/20##|#.#.##",
        "{}|on {}|published {}|release {}",
    ),
    ExampleTemplate(
        "secret",
        "|".join(["~" * 18, "~" * 40, "*" * 24, "??????##", "^?????#!", "****#***"]),
        """password={}|token = "{}"|api_key: {}|"secret": "{}"|pwd='{}'""",
    ),
    ExampleTemplate(
        "secret", "|".join(["*" * 32, "~" * 32]), "Bearer {}|the access token is {}"
    ),
    ExampleTemplate(
        "secret",
        "|".join(
            [
                "AKIA" + "^^^#" * 4,
                "AKIA" + "^" * 16,
                "ghp_" + "*" * 36,
                "sk-" + "*" * 32,
            ]
        ),
        "{}|{}|key {}",
    ),
    ExampleTemplate(
        None, "????????|??????|^????|<????????>", "password: {}|token = {}|the key: {}"
    ),
    ExampleTemplate(
        None,
        "|".join(
            [
                "~" * 40,
                "~" * 32,
                "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
                "?????-???-20##-??",
            ]
        ),
        "{}|commit {}|checksum: {}|see /docs/{}",
    ),
)


def _luhn_check_digit(number: str) -> str:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )


def made_up_examples(
    spark: SparkSession, n_per_template: int = 150, seed: int = 0
) -> DataFrame:
    """Generate ``text`` rows, each with one PII or non-PII value and its ground-truth ``spans``."""
    rng = Random(seed)

    def generate_filler() -> str:
        return " ".join(rng.choices(_FILLER_WORDS, k=rng.randrange(6)))

    def generate_example(template: ExampleTemplate) -> tuple[str, list[tuple]]:
        value_format = rng.choice(template.formats.split("|"))
        value = "".join(rng.choice(_WILDCARDS.get(char, char)) for char in value_format)
        value = value.replace("%", _luhn_check_digit(value))
        prefix, _, suffix = rng.choice(template.sentences.split("|")).partition("{}")
        before = f"{generate_filler()}{rng.choice([' ', ', ', '. '])}{prefix}"
        spans = (
            [(template.kind, len(before), len(before) + len(value))]
            if template.kind
            else []
        )
        return f"{before}{value}{suffix} {generate_filler()}", spans

    return create_local_dataframe(
        spark,
        (
            generate_example(template)
            for template in _EXAMPLE_TEMPLATES
            for _ in range(n_per_template)
        ),
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
