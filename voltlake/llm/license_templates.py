"""Text templates for common licenses and license notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text or notice. A match must include all ``key_words``, which distinguish it from similar licenses."""

    license: str
    category: str
    text: str
    key_words: str = ""


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")

# Published license texts and the standard notices recommended by their stewards.
MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software."""
ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
    required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
    the specific language governing permissions and limitations under the License."""
MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
    not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {name} Public
    License as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version."""
UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
    publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
    for any purpose, commercial or non-commercial, and by any means."""

GNU_LICENSES = {
    "GPL-2.0": ("GNU General", "2"),
    "GPL-3.0": ("GNU General", "3"),
    "LGPL-2.1": ("GNU Lesser General", "2.1"),
    "LGPL-3.0": ("GNU Lesser General", "3"),
    "AGPL-3.0": ("GNU Affero General", "3"),
}
CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}

TEMPLATES = (
    LicenseTemplate("Unlicense", "public_domain", UNLICENSE),
    LicenseTemplate(
        "CC0-1.0", "public_domain", "CC0 1.0 Universal Public Domain Dedication", "CC0"
    ),
    LicenseTemplate("MIT", "permissive", MIT),
    LicenseTemplate("MIT", "permissive", "Released under the MIT License", "MIT"),
    LicenseTemplate("ISC", "permissive", ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE, "endorse"
    ),
    LicenseTemplate("Apache-2.0", "permissive", APACHE_NOTICE, "Apache"),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Licensed under the Apache License, Version 2.0",
        "Apache 2",
    ),
    LicenseTemplate("MPL-2.0", "copyleft", MOZILLA_NOTICE, "Mozilla"),
    *(
        LicenseTemplate(
            license,
            "copyleft",
            notice.format(name=name, version=version),
            f"{name} {version}",
        )
        for license, (name, version) in GNU_LICENSES.items()
        for notice in (
            GNU_NOTICE,
            "licensed under the {name} Public License, version {version}",
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-{version}",
            category,
            f"licensed under {title} {version}",
            f"{title} {version}",
        )
        for code, (name, category) in CREATIVE_COMMONS.items()
        for title in (f"CC {code}", f"Creative Commons {name}")
        for version in ("3.0", "4.0")
    ),
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
)
