"""Templates for licence detection: short phrases and the standard notices of common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a licence. Matching ignores case and punctuation.

    An `exact` template must match word for word. Others allow deleted, substituted or inserted words, but words in
    square brackets are required because they distinguish the licence from similar ones.
    """

    label: str
    text: str
    exact: bool = False


BASE_PHRASES = (
    Template("mit", "under the MIT license", exact=True),
    Template("apache-2", "Apache License, Version 2", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
)

# Label, name and version of the GNU licences, followed by their recommended per-file notices.
_GNU_LICENSES = (
    ("gpl-2", "GNU General", "2"),
    ("gpl-3", "GNU General", "3"),
    ("lgpl-2.1", "GNU Lesser General", "2.1"),
    ("lgpl-3", "GNU Lesser General", "3"),
    ("agpl-3", "GNU Affero General", "3"),
)
_GNU_NOTICES = (
    "[{name}] Public License, [version {version}]",
    """is free software: you can redistribute it and/or modify it under the terms of the [{name}] Public License as
    published by the Free Software Foundation, either [version {version}] of the License, or (at your option) any later
    version.""",
)

# Label and elements of the Creative Commons licences.
_CREATIVE_COMMONS = (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    Template(
        "apache-2",
        """Licensed under the [Apache] License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    Template("bsd-2-clause", _BSD_CLAUSES),
    Template(
        "bsd-3-clause",
        f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to
        [endorse or promote] products derived from this software without specific prior written permission.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "mpl-2",
        """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        "This is free and [unencumbered] software released into the public domain.",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved."),
    *(
        Template(label, notice.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    *(
        Template(label, f"Creative Commons [{elements}]")
        for label, elements in _CREATIVE_COMMONS
    ),
    *(
        Template(label, f"[{label}] {version}")
        for label, _ in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
