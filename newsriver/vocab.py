"""Fixed vocabularies and defaults shared by the pipeline."""

from __future__ import annotations

# The 17 article categories the classifier may assign, in their canonical spelling.
CATEGORIES = (
    "IT_과학", "건강", "경제", "교육", "국제", "라이프스타일", "문화", "사건사고", "사회일반",
    "산업", "스포츠", "여성복지", "여행레저", "연예", "정치", "지역", "취미",
)
# Category given to anything outside the list above ("unclassified").
UNCLASSIFIED = "미분류"
# Marker a classifier reply may put before its answer ("category:").
CATEGORY_MARKER = "카테고리:"

# Writer stored when a message names no author.
UNKNOWN_WRITER = "Unknown"

# Placeholder article for a message that cannot be parsed: title "error occurred",
# summary "an error occurred while parsing the message", every other field empty.
PLACEHOLDER_TITLE = "오류 발생"
PLACEHOLDER_SUMMARY = "메시지 파싱 중 오류가 발생했습니다"

# Time zone the news is dated in, and the default ingest clock for unreadable dates.
NEWS_TZ = "Asia/Seoul"
NEWS_OFFSET = "+09:00"
DEFAULT_INGEST_TS = "2026-04-01T00:00:00+09:00"
DEFAULT_REPORT_DATE = "2026-03-15"

# Store column limits (characters) and the embedding width.
TITLE_MAX = 200
URL_MAX = 200
WRITER_MAX = 255
CATEGORY_MAX = 50
EMBEDDING_DIM = 1536

# Model input limit in tokens.
MODEL_INPUT_TOKENS = 5000
