SELECT fight_link, scheduled_seconds, fight_seconds FROM timed_fights
