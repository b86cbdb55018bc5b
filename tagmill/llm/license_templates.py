"""Default templates for detecting license notices and short license texts."""

from __future__ import annotations

from collections.abc import Iterator

# License names as they appear after the word "under" in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": [
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License, Version 2.0",
    ],
}
# GNU license families and their versions.
_GNU_FAMILIES = {
    "AGPL": ("Affero General Public", ["3"]),
    "GFDL": ("Free Documentation", ["1.2", "1.3"]),
    "GPL": ("General Public", ["2", "3"]),
    "LGPL": ("Lesser General Public", ["2.1", "3"]),
}
# Creative Commons license variants, versions and full element names.
_CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]
_CC_ELEMENT_NAMES = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# Standard wording as published by the license stewards.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for license_id, names in _LICENSE_NAMES.items():
        yield from ((license_id, name) for name in names)
    for variant in _CC_VARIANTS:
        full_name = "-".join(
            _CC_ELEMENT_NAMES[element] for element in variant.split("-")
        )
        for version in _CC_VERSIONS:
            yield f"CC-{variant}-{version}", f"CC {variant} {version}"
            yield f"CC-{variant}-{version}", f"a Creative Commons {full_name} {version}"
    for license_id, kind, version in _iter_gnu_licenses():
        yield license_id, f"the GNU {kind} License, version {version}"


def _iter_gnu_licenses() -> Iterator[tuple[str, str, str]]:
    for family, (kind, versions) in _GNU_FAMILIES.items():
        yield from (
            (f"{family}-{float(version)}", kind, version) for version in versions
        )


def default_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as `(license_id, text)` pairs."""
    license_names = list(_iter_license_names())
    return [
        *((license_id, f"under {name}") for license_id, name in license_names),
        *(
            (license_id, f"under the terms of {name}")
            for license_id, name in license_names
        ),
        *(
            (license_id, f"SPDX-License-Identifier: {license_id}")
            for license_id in dict(license_names)
        ),
        *(
            (license_id, _GNU_HEADER.format(kind=kind, version=version))
            for license_id, kind, version in _iter_gnu_licenses()
        ),
        ("Apache-2.0", _APACHE_HEADER),
        ("BSD-2-Clause", _BSD_TWO_CLAUSES),
        ("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
        ("ISC", _ISC),
        ("MIT", _MIT),
        ("Unlicense", _UNLICENSE),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]
