from marginmill.cli import main

main()
