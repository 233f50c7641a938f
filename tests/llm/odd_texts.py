"""Texts that are easily handled wrongly; all invented for the tests."""

TEXTS = [
    "The cat sat on the mat.",
    "",
    None,
    " ",
    "   leading and   inner  runs ",
    "\n\n\tTabs\tand\r\nlines\x0b\x0c end\n",
    "naïve café Ünïcode ÀÉ ß ﬁ ẞ İstanbul ΣΑΣ ςσ",
    "日本語のテキスト 与中文 混ざる 한국어",
    "emoji 👩‍👩‍👧‍👦 🇩🇪 ok👍🏽",
    "don't we'll I'd they're 'rest 're \"'s' it''s",
    "1234567890 3.14 ½ ٣٤٥",
    "a▁b ▁▁ c",
    "<|endoftext|> x<|endoftext|>y <|endoftext|><|endoftext|>  <|startoftext|>!",
    "<s> </s> <unk> <0x0A>",
    "no break  wide　spaces line \x85 \x1c\x1d x",
    "́ combining é ạ̈",
    "!!!???...---===   ###$$$%%%",
    "x" * 3000,
    "ab " * 2000,
    "The cat sat on the mat.",
    "\x00 nul \x7f del ﻿ bom �",
    "SHOUTING!! AND quiet; tab\t\tend  ",
]
