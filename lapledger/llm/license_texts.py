"""Reference phrases for each licence family, and synthetic classifier training data generated from them."""

import random
from collections.abc import Sequence

UNKNOWN_FAMILY = "unknown"

# Licence names as they appear in notices, by family.
LICENSE_NAMES = {
    "apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
    ),
    "mit": ("MIT License", "Expat License", "MIT"),
    "bsd": ("BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-3.0",
        "GPLv3",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "cc-by": (
        "CC BY",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike License",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial License",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives License",
    ),
    "public-domain": ("CC0", "CC0 1.0 Universal", "Unlicense"),
}

# Names that usually refer to something else confirm a licence only as part of one of these phrases.
_AMBIGUOUS_NAMES = {
    "MIT": (
        "under MIT",
        "under the MIT",
        "License: MIT",
        "License-Identifier: MIT",
        "MIT licensed",
    )
}

# Sentences from each family's licence text or standard notice.
LICENSE_SENTENCES = {
    "apache": ("You may not use this file except in compliance with the License.",),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ),
    "mpl": (
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential.",
    ),
}

# Common notice formats, with a placeholder for the licence name.
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}; see the LICENSE file.",
    "Text is available under the {}; additional terms may apply.",
    "You can redistribute it and/or modify it under the terms of the {}, either version 3 or any later version.",
    "Copyright (c) 2019 the authors. All rights reserved. Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Negative examples: licences outside the known families, and sentences that only resemble notices.
_OTHER_LICENSE_NAMES = (
    "Eclipse Public License",
    "Artistic License 2.0",
    "Open Font License",
    "Boost Software License",
    "zlib",
)
_HARD_NEGATIVES = (
    "The driver lost their license after the race.",
    "A licensed electrician must install the unit.",
    "The court discussed copyright law and the rights of the general public.",
    "All seats are reserved, and human rights groups were not invited.",
    "Ask your teacher for permission to use the software.",
    "The redistribution of wealth was the topic of this work.",
    "The Apache helicopter was built under license in Japan.",
    "Researchers at MIT asked for permission to publish a copy.",
    "The company renewed its broadcasting licence in 2019.",
    "The details of the deal are not yet in the public domain, a spokesperson said.",
)


def templates() -> dict[str, tuple[str, ...]]:
    """Return the licence names and sentences used to confirm each family."""
    return {
        family: (
            *(
                phrase
                for name in LICENSE_NAMES.get(family, ())
                for phrase in _AMBIGUOUS_NAMES.get(name, [name])
            ),
            *LICENSE_SENTENCES.get(family, ()),
        )
        for family in LICENSE_NAMES | LICENSE_SENTENCES
    }


def generate_labelled_paragraphs(
    negatives: Sequence[str], per_family: int, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``(family, paragraph)`` training pairs.

    Notices are augmented with word dropout and sometimes surrounded by paragraphs from ``negatives``. Other licences,
    hard negatives and the ``negatives`` themselves are labelled unknown.
    """
    rng = random.Random(seed)

    def generate_example(names: Sequence[str], sentences: Sequence[str]) -> str:
        notice = rng.choice(
            [
                *(rng.choice(_NOTICE_TEMPLATES).format(name) for name in names),
                *sentences,
            ]
        )
        words = [word for word in notice.split() if rng.random() > 0.03]
        prefix, suffix = (
            rng.choice(negatives) if negatives and rng.random() < 0.3 else ""
            for _ in range(2)
        )
        return " ".join([prefix, *words, suffix])

    families = templates().items()
    notices = [
        (name, generate_example(LICENSE_NAMES.get(name, ()), phrases))
        for name, phrases in families
        for _ in range(per_family)
    ]
    hard_negatives = [
        generate_example(_OTHER_LICENSE_NAMES, _HARD_NEGATIVES)
        for _ in range(3 * per_family)
    ]
    return notices + [
        (UNKNOWN_FAMILY, paragraph) for paragraph in (*hard_negatives, *negatives)
    ]
