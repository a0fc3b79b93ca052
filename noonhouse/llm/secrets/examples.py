"""Synthetic secrets and hard negatives used to train the default model."""

from pyspark.sql import DataFrame, SparkSession

from noonhouse.llm.learning.specimens import (
    ExampleTemplate,
    build_labelled_texts,
    generate_example_parts,
)

_BARE_CONTEXTS = ("@@",)
_KEY_CONTEXTS = (
    "Authorization: Bearer @@",
    "Authorization: Basic @@",
    'client_secret = "@@"',
    "secret_access_key = @@",
    "export {A2,6}_KEY=@@",
    '"private_key": "@@",',
    "x-api-key: @@",
    "?access_token=@@&{a3,6}=1",
    "auth: '@@'",
    '{a3,7}_key   =   "@@"',
    "<apiKey>@@</apiKey>",
    "my key is @@",
    "with the token @@",
)
_PASSWORD_CONTEXTS = (
    "pwd=@@",
    'pass = "@@"',
    "DB_PASS=@@",
    "Password: @@",
    "password=@@",
    "passphrase: @@",
    "my password is @@",
    "--password @@",
    "<password>@@</password>",
    "pwd    =    @@",
    "{a4,8}://{a3,7}:@@@{a3,8}.{a3}/",
)
_FIELD_CONTEXTS = (
    "name = @@",
    '"{a3,9}": "@@",',
    "{w3,9}: @@",
    "{a2,8}=@@",
    "id: @@",
    "version = '@@'",
    "<{a2,8}>@@</{a2,8}>",
    "{a3,8}   =   @@",
    "user=@@&{a3,6}=1",
)
_WORD_TEMPLATES = (
    "{a6,14}",
    "{A1}{a5,12}",
    "{a3,8}_{a3,8}",
    "{a2,6}{A1}{a3,8}{A1}{a3,8}{A1}{a3,8}",
    "{w6,14}",
)

EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "secret",
        (*_BARE_CONTEXTS * 8, *_KEY_CONTEXTS),
        (
            "ghp_{m36}",
            "glpat-{u20}",
            "sk-{m32,48}",
            "sk_live_{m24}",
            "xoxb-{d11}-{d12}-{m24}",
            "AIza{u35}",
            "AKIA{U16}",
            "ASIA{U16}",
            "eyJ{u17,33}.eyJ{u24,70}.{u43}",
        ),
    ),
    ExampleTemplate(
        "secret",
        _KEY_CONTEXTS,
        ("{m18,44}", "{b40}", "{b22,42}==", "{h16,40}", "{l20,32}", "{u24,60}"),
    ),
    ExampleTemplate(
        "secret",
        (*_BARE_CONTEXTS, "PRIVATE KEY-----\n@@\n{b20}", "{b32}\n@@\n{b20}"),
        ("{b64}", "{m32,48}"),
    ),
    ExampleTemplate(
        "secret",
        _PASSWORD_CONTEXTS,
        ("{p8,18}", "{A1}{a4,8}{d2,4}!", "{a5,8}{d2,4}", "{m8,16}", "{h12,18}"),
    ),
    ExampleTemplate(
        "secret",
        (
            "{b32}\n@@\n-----END PRIVATE KEY-----",
            "{b32}\n@@\n-----END RSA PRIVATE KEY-----",
        ),
        ("{b6,42}==", "{b7,43}=", "{b8,44}"),
    ),
    ExampleTemplate(None, (*_FIELD_CONTEXTS, *_BARE_CONTEXTS), _WORD_TEMPLATES),
    ExampleTemplate(
        None,
        _BARE_CONTEXTS,
        ("{a8,14}{A1}{a7,14}", "{A10,18}{d1,6}", "{d2,4}{a14,20}", "{A2}{d18,20}"),
    ),
    ExampleTemplate(
        None,
        _FIELD_CONTEXTS,
        (
            "{d6,13}",
            "{d1}.{d1,2}.{d1,2}-{a2,5}",
            "20{d2}-{d2}-{d2}",
            "#{h6}",
            "{a4,8}{d1,3}",
            "{d2,3}px/{d2}",
        ),
    ),
    ExampleTemplate(
        None,
        (*_KEY_CONTEXTS, *_PASSWORD_CONTEXTS),
        (
            "YOUR_{A3,8}_KEY_HERE",
            "${A3,6}_{A4,8}",
            "xxxxxxxxxxxxxxxx",
            "********",
            "required",
            "incorrect",
            "{a4,8}.{a4,9}",
            "{a6,11}",
        ),
    ),
    ExampleTemplate(
        None,
        (*_BARE_CONTEXTS * 3, "id: @@", "see @@", 'href="@@"', "https:@@"),
        (
            "{h8}-{h4}-{h4}-{h4}-{h12}",
            "//{a4,9}.com/{a3,9}/{d4}/{a3,8}-{a3,8}",
            "/{a3,6}/{a3,8}{d1}/{a4,9}/{A1}{a3,9}",
            "{a3,8}-{a3,8}-{a3,8}-20{d2}",
            "{a3,8}_{a4,8}_v{d1}_{a4,8}",
            "{A1}{a3,8}{A1}{a3,8}{A1}{a3,8}{d0,2}",
            "20{d2}-{d2}-{d2}T{d2}-{d2}-{d2}",
            "{A3}-20{d2}-{d8}",
            "{a15,24}{d1,2}",
        ),
    ),
    ExampleTemplate(
        None,
        (
            "commit @@",
            "sha256: @@",
            "checksum = @@",
            'ETag: "@@"',
            "image/png;base64,@@",
        ),
        ("{h16,40}", "{h64}", "{b40,60}="),
    ),
)


def generate_secret_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate ``count`` synthetic texts with labelled spans."""
    return build_labelled_texts(generate_example_parts(spark, EXAMPLE_TEMPLATES, count))
