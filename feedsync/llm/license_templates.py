"""Templates for licence names and official licence notices, in SPDX template markup."""

# Name-only templates that match mentions of the four most common licence families.
NAME_TEMPLATES = (
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("gpl", "GNU General Public License"),
    ("mit", "MIT License"),
)


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _variable(name: str, pattern: str = ".+") -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


def _gnu_template(name: str, version: str) -> str:
    publisher_clause = _optional("as published by the Free Software Foundation")
    version_clause = _variable("version", f"version {version}|v{version}|v {version}")
    return (
        f"GNU {name} License {publisher_clause} {_optional('either')} {version_clause}"
    )


def _creative_commons_template(code: str, elements: str) -> str:
    name = _variable("name", f"CC {code}|Creative Commons Attribution {elements}")
    return f"{name} {_optional(_variable('version', '2.0|2.5|3.0|4.0'))}"


_BSD_TEMPLATE = f"""Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: {_optional("1.")} Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. {_optional("2.")} Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

NOTICE_TEMPLATES = (
    ("agpl-3.0", _gnu_template("Affero General Public", "3")),
    (
        "all-rights-reserved",
        f"{_optional('Copyright ' + _variable('holder'))} All rights reserved",
    ),
    (
        "apache-2.0",
        f"{_optional('Licensed under the')} Apache License, {_optional('Version')} 2.0",
    ),
    ("bsd", _BSD_TEMPLATE),
    (
        "bsd-3-clause",
        f"""{_BSD_TEMPLATE} {_optional("3.")} Neither the name of {_variable("holder")} nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    ("cc-by-nc", _creative_commons_template("BY-NC", "NonCommercial")),
    ("cc-by-nd", _creative_commons_template("BY-ND", "NoDerivatives")),
    ("cc-by-sa", _creative_commons_template("BY-SA", "ShareAlike")),
    ("cc0-1.0", f"CC0 1.0 {_optional('Universal')}"),
    ("gpl-2.0", _gnu_template("General Public", "2")),
    ("gpl-3.0", _gnu_template("General Public", "3")),
    (
        "isc",
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.""",
    ),
    ("lgpl-2.1", _gnu_template("Lesser General Public", "2.1")),
    ("lgpl-3.0", _gnu_template("Lesser General Public", "3")),
    (
        "mit-grant",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
        {_variable("work")}, to deal in the {_variable("name", "Software|Materials")} without
        restriction {_optional(", including without limitation the rights to use")}""",
    ),
    (
        "mit-notice",
        f"""{_variable("verb", "Released|Licensed|Distributed|Available")} under
        {_optional("the terms of")} the MIT License""",
    ),
    (
        "mpl-2.0",
        f"Mozilla Public License, {_optional(_variable('word', 'v.|Version'))} 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
