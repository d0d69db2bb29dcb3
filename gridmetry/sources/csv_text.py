"""How CSV files keep text as it is.

Fields are quoted only where they must be, with inner quotes doubled.  Null is
an empty field and empty text a pair of quotes, so both come back as they were;
so do outer white space, backslashes and line breaks.  A file whose records may
hold line breaks is read by one task from start to end.
"""

WRITE = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
    # What the parser puts in the place of an empty field: a code point that is no character.
    "nullValue": "￿",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
