SELECT sum(amount)::BIGINT AS total FROM facts WHERE commodity = 'Coffee' AND year = 2015
