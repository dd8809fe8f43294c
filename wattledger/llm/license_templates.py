"""Default license notice templates for the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The wording of a license notice and the key phrases that a match must contain.

    If ``key_phrases`` is empty, the full wording is used as the only key phrase.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# The shortest unambiguous mentions of three common licenses.
MENTION_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Excerpts from the published texts and standard headers of widely used licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "apache-2", "www.apache.org/licenses/LICENSE-2.0", ("apache.org", "LICENSE-2.0")
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("for any purpose", "with or without fee"),
    ),
    LicenseTemplate(
        "gpl-2",
        "under the GNU General Public License, version 2",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3",
        "under the GNU General Public License, version 3",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "lgpl", "GNU Lesser General Public License", ("Lesser General Public",)
    ),
    LicenseTemplate(
        "agpl", "GNU Affero General Public License", ("Affero General Public",)
    ),
    LicenseTemplate(
        "mpl-2",
        "terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International",
        ("Commons Attribution 4.0",),
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0",)),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
