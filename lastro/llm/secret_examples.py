"""Synthetic training examples for the secret scanner. None of the values is a real credential.

A model trained only on rule-labelled findings can only learn those rules. These examples add secret formats
that the rules miss, along with hard negatives that resemble them, embedded in the context of real findings.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Sequence

from lastro.llm.char_cnn import Snippet

_ALPHANUMERIC = string.ascii_letters + string.digits

# Publicly documented access token prefixes.
_TOKEN_PREFIXES = "AIza eyJ ghp_ gho_ glpat- hf_ npm_ sk- sk_live_ xoxb-".split()

# Left context for secrets, for non-secret settings, and for either.
_SECRET_KEYWORDS = "auth credential db_pass pass passphrase password private_key pwd secret_key".split()
_NON_SECRET_KEYWORDS = "author build class date file host href id name order path title type url user version".split()
_OTHER_CONTEXT_PREFIXES = ["Bearer ", "key ", "use ", "see ", "(", '"', "\n"]

# Common words used to generate prose and identifiers.
_WORDS = """
    account and backup buffer build cache client config customer data default error event file for from handler image
    index input invoice item list local manager message model number of order output page parser photo product queue
    reader release report request result server service session source stream table test the to update user value with
""".split()


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _word(rng: random.Random, words: Sequence[str]) -> str:
    return rng.choice(words if words and rng.random() < 0.5 else _WORDS)


def _random_token(rng: random.Random) -> str:
    variants = (
        rng.choice(_TOKEN_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
        _random_string(rng, _ALPHANUMERIC, 20, 64),
        _random_string(rng, _ALPHANUMERIC + "+/", 24, 88) + rng.choice(["", "=", "=="]),
        ".".join(_random_string(rng, _ALPHANUMERIC + "-_", 16, 44) for _ in range(3)),
        _random_string(rng, string.ascii_uppercase + string.digits, 20, 32),
    )
    return rng.choice(variants)


def _random_password(rng: random.Random, words: Sequence[str]) -> str:
    variants = (
        _random_string(rng, _ALPHANUMERIC, 8, 20),
        _random_string(rng, "0123456789abcdef", 16, 40),
        _word(rng, words).title()
        + _word(rng, words)
        + _random_string(rng, string.digits, 2, 4),
        _random_token(rng),
    )
    return rng.choice(variants)


def _random_hard_negative(rng: random.Random, words: Sequence[str]) -> str:
    parts = [_word(rng, words) for _ in range(rng.randint(2, 5))]
    number = _random_string(rng, string.digits, 1, 4)
    variants = (
        parts[0] + "".join(map(str.title, parts[1:])) + rng.choice(["", number]),
        "".join(map(str.title, parts)),
        rng.choice("_-.").join([*parts[: rng.randint(1, 4)], number]),
        "_".join(parts).upper(),
        f"{parts[0]}{number}.{parts[1]}.{rng.choice(['com', 'org', 'html', 'png'])}",
        rng.choice(["", "/", "//"]) + "/".join([*parts, number]),
        str(uuid.UUID(int=rng.getrandbits(128))),
        rng.choice(".-/").join(
            _random_string(rng, string.digits, 1, 4) for _ in range(rng.randint(2, 4))
        ),
        _random_string(rng, string.digits, 8, 19),
        f"{_random_string(rng, string.ascii_uppercase, 2, 4)}-{_random_string(rng, string.digits, 4, 9)}",
    )
    value = rng.choice(variants)
    return value.upper() if rng.random() < 0.1 else value


def generate_synthetic_findings(
    snippets: Sequence[Snippet], count: int, seed: int = 0
) -> list[tuple[Snippet, bool]]:
    """Generate ``count`` (snippet, is_secret) pairs, sampling some of the context and words from ``snippets``."""
    rng, findings = random.Random(seed), []
    words = [
        word
        for before, _, _ in snippets
        for word in before.lower().split()[1:]
        if word.isascii() and word.isalpha()
    ]
    prose_contexts = [
        (before, after)
        for before, _, after in snippets
        if before.endswith(" ") and not set(before) & set(":=")
    ]
    for _ in range(count):
        before, after = (
            " ".join(rng.choices(_WORDS, k=rng.randint(0, 5))) + " ",
            f" {_word(rng, words)} ",
        )
        if prose_contexts and rng.random() < 0.5:
            before, after = rng.choice(prose_contexts)
        before, after = before.lstrip(), rng.choice([after, after, "", "\n", ".", ","])
        is_secret = rng.random() < 0.5
        context_draw = rng.random()
        value = _random_token(rng) if is_secret else _random_hard_negative(rng, words)
        if context_draw < 0.4:
            keyword = rng.choice(
                _SECRET_KEYWORDS
                if is_secret
                else [*_NON_SECRET_KEYWORDS, _word(rng, [])]
            )
            quote = rng.choice(["", '"', "'"])
            value = _random_password(rng, words) if is_secret else value
            before += (
                rng.choice([keyword, keyword.upper()])
                + rng.choice(["=", " = ", ": ", '": '])
                + quote
            )
            after = quote + after
        elif context_draw < 0.45 and is_secret:
            before += f"{rng.choice(['amqp', 'https', 'mysql', 'postgres'])}://{_word(rng, words)}:"
            value, after = _random_password(rng, words), f"@{_word(rng, words)}."
        elif context_draw < 0.6:
            before += rng.choice(_OTHER_CONTEXT_PREFIXES)
        findings.append(((before, value, after), is_secret))
    return findings
