"""Synthetic credentials and hard negatives for training the secret tagger.

A real corpus has too few secrets, and only those the regex patterns already match get labels. In
a template, ``{alphabet:n}`` or ``{alphabet:m-n}`` expands to random characters, ``(a|b)`` expands
to one of the alternatives, and the secret is delimited by ``«`` and ``»``.
"""

import random
import re
import string

ALPHABETS = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "af": "abcdef",
    "9": string.digits,
    "rule": "-_",
    "a9": string.ascii_lowercase + 2 * string.digits,
    "A9": string.ascii_uppercase + string.digits,
    "Aa9": string.ascii_letters + string.digits,
    "hex": string.hexdigits[:16],
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "-_",
}
SECRET_NAME_TEMPLATE = "(pwd|pass|password|passphrase|DB_PASS|auth|credential|private_key|ACCESS_KEY|secret)"
NON_SECRET_NAME_TEMPLATE = (
    "(name|user|host|path|title|version|mode|color|label|port|id|region|format|status)"
)
WORD_TEMPLATE = "(Value|Request|Handler|Buffer|Factory|Server|Index|Config|Stream|Item|Manager|Http|Utf8)"

SECRET_TEMPLATES = (
    "«(ghp|gho|ghs|hf|npm)_{Aa9:34-40}»",
    "«(sk-|sk-proj-|glpat-|AIza){url64:20-48}»",
    "«(sk|rk)_(live|test)_{Aa9:24-32}»",
    "«xox(b|p)-{9:10-12}-{9:10-13}-{Aa9:24}»",
    "«(AKIA|ASIA){A9:16}»",
    "«{Aa9:24-64}»",
    "«{base64:38-86}(|=|==)»",
    "«{hex:32-64}»",
    "(|Bearer )«eyJ{url64:17-33}.eyJ{url64:20-70}.({url64:22-86}|{Aa9:22-43})»",
    "«(SG|ya29|{Aa9:24}).{Aa9:22-30}.{Aa9:22-43}»",
    "(Authorization: |)(Bearer|Basic|bearer) «({Aa9:16-44}|{a9:16-40})»",
    "(postgres|mysql|https|redis)://{a:4-8}:«({Aa9:8-20}|{a9:8-20})»@{a:4-9}.example.com",
    SECRET_NAME_TEMPLATE + "(=| = |: )«({Aa9:8-30}|{a9:8-30}|{hex:12-30})»",
    SECRET_NAME_TEMPLATE + '(=| = |: )"«({Aa9:8-30}|{a9:8-30}|{hex:12-40})»"',
    "-----BEGIN (RSA |EC |)PRIVATE KEY-----\n«{base64:64}\n{base64:64}\n{base64:20-60}(|=|==)»\n"
    "-----END PRIVATE KEY-----",
)
NON_SECRET_TEMPLATES = (
    "{a:4-9}(.|_|){9:1-3}@{a:4-8}{9:0-2}.example.(com|org)",
    "{9:1-3}.{9:1-3}.{9:1-3}.{9:1-3}",
    "(+{9:1-2} {9:3} {9:3}-{9:4}|{9:3}-{9:2}-{9:4}|{9:8-20})",
    "20{9:2}-{9:2}-{9:2}(|T{9:2}:{9:2}:{9:2}Z)",
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
    "https://{a:3-9}.example.org/{a:2-9}/({9:2-6}|{a:3-9}-{a:3-9}-{9:4})(|.html|?page={9:1})",
    "(get|set|make|Abstract|on)" + WORD_TEMPLATE + WORD_TEMPLATE + WORD_TEMPLATE,
    WORD_TEMPLATE + WORD_TEMPLATE + WORD_TEMPLATE + WORD_TEMPLATE,
    "{a:3-9}(_|-|/){a:3-9}(_|-|/){a:3-12}(|{9:1-4})",
    "({a:20-45}|INTERNATIONALISATION|MAXIMUM_RETRY_COUNT|Donau{a:15-35})",
    "({af:6-70}|{A:6-50}|{rule:6-70}|{9:20-31})",
    NON_SECRET_NAME_TEMPLATE
    + "(=| = |: )({a:3-14}|{9:1-9}|{a:3-9}{9:1-2}|v{9:1}.{9:1-2})",
    NON_SECRET_NAME_TEMPLATE + '(=| = |: )"({a:3-14}|20{9:2}-{9:2}-{9:2}|{9:6-12})"',
    "(the|your|a) (password|secret|token|key|bearer|pass)(|:|,) (is|of|must|{a:3-12}) {a:2-12}",
    SECRET_NAME_TEMPLATE + "(=| = |: )(None|null|true|[SECRET]|<hidden>)",
)


def generate_synthetic_example(rng: random.Random) -> tuple[str, str, str]:
    """Return a random (prefix, secret, suffix) example. Half are negatives with an empty secret."""

    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(ALPHABETS[match[1]], k=length))

    template = rng.choice(rng.choice([SECRET_TEMPLATES, NON_SECRET_TEMPLATES]))
    template = re.sub(
        r"\((.*?)\)", lambda match: rng.choice(match[1].split("|")), template
    )
    prefix, _, rest = re.sub(
        r"\{(\w+):(\d+)-?(\d*)\}", expand_placeholder, template
    ).partition("«")
    secret, _, suffix = rest.partition("»")
    return prefix, secret, suffix
