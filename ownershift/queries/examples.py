"""Example migrations and values used as default arguments by the ready-to-run queries."""

from ownershift.arguments import MATCH_ALL, Migration

STUDIO = "studio@example.test"
ARCHIVE = "archive@example.test"
FAMILY = "family@example.test"
FIELD = "field@example.test"

RECENT = """asset."createdAt" >= '2025-08-27'"""
RECENT_SCREENSHOTS = f"""{RECENT} AND "originalFileName" ILIKE '%screenshot%'"""

WHOLE_ACCOUNT = Migration(STUDIO, ARCHIVE, MATCH_ALL, batch_size=None)
RECENT_UPLOADS = Migration(STUDIO, ARCHIVE, RECENT, batch_size=None)
SCREENSHOTS = Migration(STUDIO, ARCHIVE, RECENT_SCREENSHOTS, batch_size=None)
FIRST_TEN_RECENT = Migration(STUDIO, ARCHIVE, RECENT, batch_size=10)
OVERLAPPING_ACCOUNTS = Migration(STUDIO, FAMILY, MATCH_ALL, batch_size=None)
NEW_DESTINATION = Migration(FIELD, FAMILY, MATCH_ALL, batch_size=None)

NEW_WITH_PREVIEW = (
    """id IN (SELECT "assetId" FROM asset_file WHERE "type" = 'preview') AND NOT EXISTS"""
    """ (SELECT 1 FROM asset held JOIN app_user u ON u.id = held."ownerId" WHERE"""
    f""" u.email = '{FAMILY}' AND held.checksum = asset.checksum)"""
)
NEW_TO_FAMILY = Migration(STUDIO, FAMILY, NEW_WITH_PREVIEW, batch_size=None)

MEDIA_ROOTS = ("/data", "/Data", "/data2", "/srv/old/data")
SAME_SHOT = ("originalFileName", "fileCreatedAt")
WITHOUT_SAME_SHOTS = Migration(
    STUDIO, ARCHIVE, batch_size=None, duplicate_key=SAME_SHOT
)
