"""Names and wording of common license notices, to look for in documents.

Versions and variants of a license have the same wordings each, so that a notice is always nearest to its own.
"""

_GNU = [("GPL", "GNU General Public License", "program", ("1", "2", "3")), ("AGPL", "GNU Affero General Public License", "program", ("3",)),
        ("LGPL", "GNU Library General Public License", "library", ("2",)), ("LGPL", "GNU Lesser General Public License", "library", ("2.1", "3"))]
_CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
_BSD = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission."]
_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                "This product includes software developed by")


def _gnu_notices() -> list[tuple[str, str]]:
    found = []
    for short, name, kind, versions in _GNU:
        for v in versions:
            label = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            header = f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
            found += [(label, f"{name}, version {v}"), (label, f"{name} v{v}"), (label, f"{header}, version {v} of the License."),
                      (f"{label}-or-later", f"{name}, version {v} or later"), (f"{label}-or-later", f"{name}, version {v} or any later version"),
                      (f"{label}-or-later", f"{name} v{v} or later"),
                      (f"{label}-or-later", f"{header}, either version {v} of the License, or (at your option) any later version.")]
    for v in ("1.1", "1.2", "1.3"):
        found += [(f"GFDL-{v}", f"GNU Free Documentation License, Version {v}"),
                  (f"GFDL-{v}-or-later", f"GNU Free Documentation License, Version {v} or any later version")]
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    found = []
    for short, name in _CREATIVE_COMMONS:
        for v, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            label = f"CC-{short}-{v}"
            names = {name, name.replace("NoDerivatives", "NoDerivs"), name.replace("NonCommercial", "Non-Commercial").replace("ShareAlike", "Share Alike")}
            found += [(label, f"Licensed under CC {short} {v}."), (label, f"under a CC {short} {v} license"), (label, f"under the CC {short} {v} license")]
            found += [(label, f"Creative Commons {n} {v} {rest}") for n in sorted(names) for rest in (f"{scope} License", "License")]
    return found


def _bsd_notices() -> list[tuple[str, str]]:
    found = [("BSD", _BSD[0])]  # the number of clauses isn't told
    for label, clauses in (("BSD-2-Clause", _BSD[1:3]), ("BSD-3-Clause", _BSD[1:]), ("BSD-4-Clause", [*_BSD[1:3], _ADVERTISING, _BSD[3]])):
        found += [(label, " ".join([_BSD[0], *clauses])), (label, " ".join([_BSD[0], *(f"{i}. {c}" for i, c in enumerate(clauses, 1))]))]
        found += [(label, f"under the BSD {label[4]}-Clause License"), (label, f"under the {label[4]}-clause BSD license")]
    return found


def _short_mentions() -> list[tuple[str, str]]:
    found = [("Apache-2.0", "is Apache 2.0 licensed")]
    for label in ("MIT", "ISC"):
        for what in ("project", "software", "code", "library", "package", "program"):
            found += [(label, f"This {what} is {label} licensed"), (label, f"{what} is licensed under {label}")]
    return found


def _license_links() -> list[tuple[str, str]]:
    found = [("Apache-2.0", "apache.org/licenses/LICENSE-2.0"), ("MPL-2.0", "mozilla.org/MPL/2.0"), ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
             ("GPL-2.0", "gnu.org/licenses/old-licenses/gpl-2.0"), ("LGPL-2.1", "gnu.org/licenses/old-licenses/lgpl-2.1")]
    found += [(f"{name}-3.0", f"gnu.org/licenses/{name.lower()}-3.0") for name in ("GPL", "LGPL", "AGPL")]
    found += [(f"CC-{short}-{v}", f"creativecommons.org/licenses/{short.lower()}/{v}") for short, _ in _CREATIVE_COMMONS for v in ("1.0", "2.0", "2.5", "3.0", "4.0")]
    for label in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0"):
        found += [(label, f"{scheme}://opensource.org/{folder}/{label}") for scheme in ("http", "https") for folder in ("license", "licenses")]
    return found


def _tags(labels: set[str]) -> list[tuple[str, str]]:
    """What SPDX tags with these identifiers read like, see SPDX_TAG."""
    found = [(label, f"{SPDX_TAG}{label}") for label in sorted(labels)]
    return found + [(label, f"{tag}-only") for label, tag in found if label.split("-")[0] in ("GPL", "AGPL", "LGPL", "GFDL") and not label.endswith("later")]


#: How the start of an SPDX tag is read. As it stands, a tag such as that of MIT would have fewer words than a shingle.
SPDX_TAG = "SPDX license identifier, SPDX license: "

NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "under the terms of the MIT License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("Apache-1.1", "The Apache Software License, Version 1.1"),
    *_gnu_notices(),
    *_bsd_notices(),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Released under the ISC License."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("CDDL-1.0", "subject to the terms of the Common Development and Distribution License"),
    ("CDDL-1.1", "Common Development and Distribution License, Version 1.1"),
    ("EUPL-1.1", "Licensed under the EUPL, Version 1.1"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software."),
    ("Artistic-2.0", "the Artistic License 2.0"),
    ("OFL-1.1", "SIL Open Font License, Version 1.1"),
    ("MS-PL", "Microsoft Public License (Ms-PL)"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("ODbL-1.0", "under the Open Database License"),
    ("ODC-By-1.0", "Open Data Commons Attribution License"),
    ("PDDL-1.0", "Open Data Commons Public Domain Dedication and License"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "under the CC0 1.0 license"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons Zero v1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    *_creative_commons_notices(),
    *_short_mentions(),
    *_license_links(),
]
NOTICES += _tags({label for label, _ in NOTICES} - {"BSD"})
