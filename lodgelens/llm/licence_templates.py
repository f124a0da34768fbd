"""Templates for common licence notices."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence notice and the key phrases a match must contain verbatim (default: all of it)."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


def _build_gnu_templates(
    label: str, name: str, version: str
) -> tuple[LicenceTemplate, ...]:
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version."
    )
    return (
        LicenceTemplate(
            label, header, (f"under the terms of the {name}", f"version {version}")
        ),
        LicenceTemplate(label, f"{name}, version {version}"),
        LicenceTemplate(label, f"{name} v{version}"),
    )


def _build_creative_commons_templates(
    code: str, name: str
) -> tuple[LicenceTemplate, ...]:
    return tuple(
        LicenceTemplate(f"cc-{code.lower()}", f"{name_variant} {version}")
        for name_variant in (f"CC {code}", f"Creative Commons {name}")
        for version in ("3.0", "4.0")
    )


# Short phrases that identify a licence anywhere in a text.
BASE_PHRASES = (
    LicenceTemplate("mit", "under the MIT License"),
    LicenceTemplate("apache-2", "Apache License, Version 2"),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
)

# Standard headers and short forms of widely used licences.
NOTICES = (
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted, free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice",
        (
            "for any purpose with or without fee",
            "provided that the above copyright notice",
        ),
    ),
    LicenceTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered software", "public domain"),
    ),
    *_build_gnu_templates("gpl-2", "GNU General Public License", "2"),
    *_build_gnu_templates("gpl-3", "GNU General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("agpl-3", "GNU Affero General Public License", "3"),
    *_build_creative_commons_templates("BY", "Attribution"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    LicenceTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenceTemplate("cc0", "CC0 1.0"),
    LicenceTemplate("all-rights-reserved", "All rights reserved."),
)
