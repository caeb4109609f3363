"""Synthetic training data to bootstrap the PII model until labeled data is available.

Each value is generated from a mask, where `#` is a digit, `?` a lowercase letter, `^` an uppercase
letter, `%` a hexadecimal digit, `&` an uppercase letter or digit, `*` any letter or digit, and `!` a
Luhn check digit. Values are inserted, singly or as lists, into templates embedded in ordinary text.
Every fourth template is held out from training, so that thresholds are calibrated on unseen templates.
"""

from __future__ import annotations

import random
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadloom.llm.expressions import create_literal_df

_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}


@dataclass(frozen=True)
class _ExampleSpec:
    kind: str | None
    phrases: tuple[str, ...]
    masks: tuple[str, ...]


def _split_phrases(text: str) -> tuple[str, ...]:
    return tuple(text.split("|"))


_NEUTRAL_TEMPLATES = _split_phrases(
    "{}|{},|({})|it is {}|{}.|see {} and {}|here: {}|we have {}"
)
_NON_PII_TEMPLATES = _split_phrases(
    "order {}|Invoice no. {}|ISBN {}|your order number is {}|serial: {}|tracking number {}|ref={}|part {} or {}"
    "|total {}|call about order {}|SKU {}, {}|phone us with invoice {}|timestamp {}"
)
_PHONE_TEMPLATES = _split_phrases(
    "call {}|Phone: {}|mobile number {}|dial {}|call {} or {}|call me on {}|fax {}, {}|my cell is {}"
    "|phones {}, {} and {}|to order, call {}|telephone us at {} or {}|hotline {} or {}"
)
_NATIONAL_ID_TEMPLATES = _split_phrases(
    "SSN: {}|social security number {}|SSN {}, {}|tax id {}|the SSN on file is {}|SSNs {}, {} and {}|ssn={}"
    "|social security no. {} or {}"
)
_API_KEY_TEMPLATES = _split_phrases(
    """token = "{}"|api_key: {}|secret='{}'|access token: {}|the key is {}|SECRET_KEY={}|key="{}"|token={}"""
)
_PASSWORD_TEMPLATES = _split_phrases(
    "password={}|my password is {}|Password: {}|the passphrase was {}|pwd='{}'|the old password was {}"
    '|DB_PASSWORD = "{}"|passcode: {}'
)
# Hard negatives: prose and code where a secret-related cue is not followed by a secret.
_NON_SECRET_TEMPLATES = _split_phrases(
    "the key point: {}|primary key: {}|the secret of it all: {}|a key lesson: {}|sort key = {}|token = {}|key={}"
    '|next token: {}|note: {}|name={}|title="{}"|foreign key: {}|password rules are simple: {}|one secret: {}'
)
_WORD_MASKS = (
    "????????",
    "^??????",
    "^???????-^?????????",
    "????????_??",
    "????????????",
    "?????.????()",
    "??????.",
)
_CODE_MASKS = (
    "%" * 18,
    "%" * 32,
    "%" * 40,
    "*" * 24,
    "&" * 20,
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
)
_WEAK_SECRET_MASKS = (
    "****#*****",
    "??????##",
    "??????#??????",
    "^????####",
    "?#??#???",
)
_EXAMPLE_SPECS = (
    # Formats that are identifiable as PII without context.
    _ExampleSpec(
        "email",
        (*_NEUTRAL_TEMPLATES, "mail {}"),
        ("?????.##@?????.example", "???? [at] ????? [dot] test", "???(at)????.test"),
    ),
    _ExampleSpec(
        "ip",
        (*_NEUTRAL_TEMPLATES, "client {}"),
        ("1#.1##.#.##", "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%", "2001:db8::%%%%:%%%"),
    ),
    _ExampleSpec(
        "card",
        (*_NEUTRAL_TEMPLATES, "card {}"),
        ("4##############!", "5### #### #### ###!", "4###.####.####.###!"),
    ),
    _ExampleSpec(
        "phone",
        (*_NEUTRAL_TEMPLATES, "Tel. {}"),
        ("+1 (###) ###-####", "(###) ###-####", "###-###-####", "+## ## #### ####"),
    ),
    _ExampleSpec("national_id", (*_NEUTRAL_TEMPLATES, "SSN {}"), ("###-##-####",)),
    _ExampleSpec(
        "bank_account",
        (*_NEUTRAL_TEMPLATES, "IBAN {}"),
        ("DE## #### #### #### #### ##", "GB##^^^^##############"),
    ),
    _ExampleSpec(
        "secret",
        (*_NEUTRAL_TEMPLATES, "key {}"),
        ("AKIA" + "&" * 16, "AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk_" + "*" * 24),
    ),
    # Ambiguous formats that count as PII only when the preceding context indicates it.
    _ExampleSpec(
        "phone",
        _PHONE_TEMPLATES,
        ("##########", "##########", "0### #######", "###.###.####"),
    ),
    _ExampleSpec(
        "national_id", _NATIONAL_ID_TEMPLATES, ("#########", "#########", "### ## ####")
    ),
    _ExampleSpec("secret", _API_KEY_TEMPLATES, (*_CODE_MASKS, *_WEAK_SECRET_MASKS[:2])),
    _ExampleSpec(
        "secret", _PASSWORD_TEMPLATES, (*_WEAK_SECRET_MASKS, *_CODE_MASKS[:2])
    ),
    _ExampleSpec(
        "secret",
        _split_phrases("password={}|pwd='{}'|passwd={}|PASSWORD=\"{}\""),
        ("????????", "^??????"),
    ),
    _ExampleSpec(
        None, _NEUTRAL_TEMPLATES, tuple("#" * digits for digits in range(9, 20))
    ),
    _ExampleSpec(None, _NEUTRAL_TEMPLATES, ("#" * 9, "#" * 10)),
    _ExampleSpec(
        None,
        _NON_PII_TEMPLATES,
        (
            "#" * 10,
            "#" * 13,
            "###-###-####",
            "###-##-####",
            "^^" + "#" * 14,
            "####-####-####-####",
        ),
    ),
    _ExampleSpec(
        None,
        (
            *_NEUTRAL_TEMPLATES,
            "commit {}",
            "checksum: {}",
            'id="{}"',
            "sha {}",
            "/files/{}/",
        ),
        _CODE_MASKS,
    ),
    # Dates, times, amounts, versions and plain words.
    _ExampleSpec(
        None,
        _NEUTRAL_TEMPLATES,
        (
            "20##-0#-1#",
            "1#:##:##",
            "### ### ###",
            "#.#########",
            "19##-20##",
            "+#.## ##",
            "##",
        ),
    ),
    _ExampleSpec(
        None,
        (*_NEUTRAL_TEMPLATES, "version {}", "build {}"),
        ("1#.#.9###.##", "3##.4##.###.###"),
    ),
    _ExampleSpec(None, _NON_SECRET_TEMPLATES, _WORD_MASKS),
    _ExampleSpec(None, _NON_SECRET_TEMPLATES, _WORD_MASKS[3:]),
    _ExampleSpec(
        None,
        _split_phrases("the model is {}|room: {}|name={}|it was {}|user: {}"),
        (*_WEAK_SECRET_MASKS[1:], "######"),
    ),
    _ExampleSpec(
        None,
        (*_NEUTRAL_TEMPLATES, "the key {}"),
        ("^" * 16, "^" * 20, "^" * 26, "^" + "?" * 15, "^" + "?" * 22),
    ),
)
# Text prepended to each template. Some prefixes contain a cue that is too far from the value to be relevant.
_TEXT_PREFIXES = _split_phrases(
    "||Thanks for writing. |As we agreed last week, |The meeting ran late.\n|# settings\n|Dear all, "
    "|Our call ran long and nobody took any notes of it. |The key to a good loaf is a very hot oven. "
    "|In order to be on the safe side this time, "
)


def generate_training_examples(
    spark: SparkSession, per_case: int = 120, seed: int = 0
) -> DataFrame:
    """Generate short texts with labeled `spans`, covering common PII formats and similar-looking negative examples."""
    rng = random.Random(seed)
    rows = []
    for spec in _EXAMPLE_SPECS:
        for example_idx in range(per_case):
            template_idx = example_idx % len(spec.phrases)
            text, *suffixes = (
                rng.choice(_TEXT_PREFIXES)
                + spec.phrases[template_idx]
                + rng.choice(("", " and"))
            ).split("{}")
            mask, spans = rng.choice(spec.masks), []
            for suffix in suffixes:
                value = _fill_mask(mask, rng)
                spans.append(
                    {
                        "kind": spec.kind,
                        "start": len(text),
                        "end": len(text) + len(value),
                    }
                )
                text += value + suffix
            rows.append(
                {
                    "text": text,
                    "spans": spans if spec.kind else [],
                    "calibrates": template_idx % 4 == 3,
                }
            )
    schema = "text string, spans array<struct<kind string, start int, end int>>, calibrates boolean"
    return create_literal_df(spark, rows, schema)


def _fill_mask(mask: str, rng: random.Random) -> str:
    value = "".join(rng.choice(_ALPHABETS.get(symbol, symbol)) for symbol in mask)
    digits = [int(symbol) for symbol in reversed(value) if symbol.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value.replace("!", str(-luhn_sum % 10))
